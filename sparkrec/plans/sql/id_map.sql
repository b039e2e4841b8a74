-- The distinct map between original ids and dense indexes.
WITH {{R}}
SELECT 'user' AS entity, user_id AS id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS BIGINT) AS idx
FROM (SELECT DISTINCT user_id FROM R)
UNION ALL
SELECT 'movie', movie_id, CAST(row_number() OVER (ORDER BY movie_id) - 1 AS BIGINT)
FROM (SELECT DISTINCT movie_id FROM R)
