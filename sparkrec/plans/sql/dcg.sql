-- Mean per-user DCG@10 mixing true train ratings and predicted test ratings.
WITH {{R}}, {{H20}}, {{BASE}},
ranks AS (
  SELECT user_id, movie_id,
         row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id DESC) AS true_rank
  FROM R),
V AS (
  SELECT H.user_id, H.movie_id, ranks.true_rank,
         CASE WHEN H.split = 'test' THEN P.prediction ELSE H.rating END AS v
  FROM H JOIN ranks USING (user_id, movie_id)
         LEFT JOIN P ON H.user_id = P.user_id AND H.movie_id = P.movie_id),
top AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY v DESC, movie_id DESC) AS p FROM V),
per_user AS (
  SELECT user_id, sum((pow(2.0, v) - 1) / log2(true_rank + 1)) AS d FROM top WHERE p <= 10
  GROUP BY user_id)
SELECT avg(d) AS dcg, count(*) AS n_users FROM per_user
