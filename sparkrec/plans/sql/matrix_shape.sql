-- Shape index (movies / users) and sparsity of the user by movie matrix.
WITH v AS (
  SELECT user_id, movie_id, rating, rated_at FROM ratings
  WHERE movie_id IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
), R AS (
  SELECT user_id, movie_id, rating, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn FROM v)
  WHERE rn = 1
), t AS (
  SELECT count(*)::DOUBLE AS n, count(DISTINCT user_id)::DOUBLE AS u,
         count(DISTINCT movie_id)::DOUBLE AS m FROM R
)
SELECT m / u AS shape, 1 - n / (u * m) AS sparsity FROM t
