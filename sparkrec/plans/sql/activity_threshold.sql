-- The largest count t that keeps at least 100000 users, and how many it keeps.
WITH {{R}},
c AS (SELECT user_id, count(*) AS n FROM R GROUP BY user_id),
h AS (SELECT n, count(*) AS k FROM c GROUP BY n),
ge AS (SELECT n, sum(k) OVER (ORDER BY n DESC) AS n_ge FROM h),
pick AS (SELECT max(n) AS t FROM ge WHERE n_ge >= 100000)
SELECT CAST(coalesce(t, (SELECT min(n) FROM c)) AS BIGINT) AS min_ratings,
       (SELECT count(*) FROM c WHERE n >= coalesce(t, (SELECT min(n) FROM c))) AS n_kept
FROM pick
