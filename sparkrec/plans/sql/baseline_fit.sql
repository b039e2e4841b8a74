-- The bias baseline on the train side of the latest-rating holdout, as rows.
WITH {{R}}, {{H}}, {{BASE}}
SELECT 'global' AS side, CAST(NULL AS BIGINT) AS id, mu AS value, n AS n_ratings FROM g
UNION ALL SELECT 'user', user_id, b_u, n_u FROM bu
UNION ALL SELECT 'movie', movie_id, b_i, n_i FROM bi
