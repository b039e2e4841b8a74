-- Ten unseen movies per user with at least two valid ratings, ranked by the baseline.
WITH v AS (
  SELECT user_id, movie_id, rating, rated_at FROM ratings
  WHERE movie_id IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
), R AS (
  SELECT user_id, movie_id, rating, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn FROM v)
  WHERE rn = 1
), mu AS (SELECT avg(rating) AS mu FROM R),
bu AS (SELECT user_id, avg(rating) - (SELECT mu FROM mu) AS b_u, count(*) AS n
       FROM R GROUP BY user_id),
bi AS (SELECT movie_id, avg(rating) - (SELECT mu FROM mu) AS b_i FROM R GROUP BY movie_id),
cand AS (
  SELECT u.user_id, i.movie_id, (SELECT mu FROM mu) + u.b_u + i.b_i AS score
  FROM bu u CROSS JOIN bi i
  WHERE u.n >= 2
    AND NOT EXISTS (SELECT 1 FROM R WHERE R.user_id = u.user_id AND R.movie_id = i.movie_id)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY round(score, 9) DESC, movie_id) AS rank FROM cand
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, score FROM ranked WHERE rank <= 10
