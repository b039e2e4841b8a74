-- Share of all movies reaching some user's top ten among the user's own test movies.
WITH {{R}}, {{H20}}, {{BASE}},
best AS (
  SELECT movie_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY round(prediction, 9) DESC, movie_id) AS p FROM P)
  WHERE p <= 10),
c AS (SELECT count(DISTINCT movie_id) AS n_covered FROM best),
m AS (SELECT count(DISTINCT movie_id) AS n_movies FROM R)
SELECT n_covered, n_movies, CAST(n_covered AS DOUBLE) / n_movies AS coverage FROM c, m
