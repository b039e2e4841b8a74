-- Mean mixed DCG@10 over mean ideal DCG@10.
WITH {{R}}, {{H20}}, {{BASE}},
ranks AS (
  SELECT user_id, movie_id,
         row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id DESC) AS true_rank
  FROM R),
V AS (
  SELECT H.user_id, H.movie_id, H.rating, ranks.true_rank,
         CASE WHEN H.split = 'test' THEN P.prediction ELSE H.rating END AS v
  FROM H JOIN ranks USING (user_id, movie_id)
         LEFT JOIN P ON H.user_id = P.user_id AND H.movie_id = P.movie_id),
mixed AS (
  SELECT user_id, sum((pow(2.0, v) - 1) / log2(true_rank + 1)) AS d FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY v DESC, movie_id DESC) AS p FROM V)
  WHERE p <= 10 GROUP BY user_id),
ideal AS (
  SELECT user_id, sum((pow(2.0, rating) - 1) / log2(true_rank + 1)) AS d FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id DESC) AS p
    FROM V)
  WHERE p <= 10 GROUP BY user_id)
SELECT avg(mixed.d) AS dcg, avg(ideal.d) AS ideal_dcg, avg(mixed.d) / avg(ideal.d) AS ndcg
FROM mixed JOIN ideal USING (user_id)
