-- How many movies have exactly n valid ratings.
WITH v AS (
  SELECT user_id, movie_id, rating, rated_at FROM ratings
  WHERE movie_id IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
), R AS (
  SELECT user_id, movie_id, rating, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn FROM v)
  WHERE rn = 1
), c AS (SELECT movie_id, count(*) AS n_ratings FROM R GROUP BY movie_id)
SELECT n_ratings, count(*) AS n_entities FROM c GROUP BY n_ratings
