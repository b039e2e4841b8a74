-- The latest-rating holdout after moving each cold movie's smallest-user test row to train.
WITH {{R}}, {{H}},
cold AS (
  SELECT movie_id, min(user_id) AS user_id FROM H
  WHERE split = 'test' AND movie_id NOT IN (SELECT movie_id FROM H WHERE split = 'train')
  GROUP BY movie_id)
SELECT H.user_id, H.movie_id, H.rating,
       CASE WHEN cold.user_id IS NOT NULL THEN 'train' ELSE H.split END AS split
FROM H LEFT JOIN cold ON H.user_id = cold.user_id AND H.movie_id = cold.movie_id
