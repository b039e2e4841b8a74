-- Test ratings of the latest-rating holdout whose movie has no train rating.
WITH {{R}}, {{H}}
SELECT user_id, movie_id, rating FROM H
WHERE split = 'test'
  AND movie_id NOT IN (SELECT movie_id FROM H WHERE split = 'train')
