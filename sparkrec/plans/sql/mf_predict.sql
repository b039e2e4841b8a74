-- Baseline plus stand-in factor products on the holdout's test ratings.
WITH {{R}}, {{H}}, {{BASE}},
d AS (
  SELECT P.user_id, P.movie_id,
         (SELECT sum(((P.user_id * (f + 3)) % 17 - 8) / 16.0 * (((P.movie_id * (f + 3)) % 17 - 8) / 16.0))
          FROM range(4) t(f)) AS dot
  FROM P)
SELECT P.user_id, P.movie_id, P.rating,
       P.prediction + CASE WHEN P.b_u IS NOT NULL AND P.b_i IS NOT NULL THEN d.dot ELSE 0 END
         AS prediction
FROM P JOIN d USING (user_id, movie_id)
