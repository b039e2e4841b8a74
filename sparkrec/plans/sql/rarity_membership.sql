-- Genre weights exp(-size / max size), normalized over each movie's genres.
WITH cl AS (SELECT DISTINCT genre AS cluster, movie_id FROM genre_rows),
sz AS (SELECT cluster, count(*) AS size FROM cl GROUP BY cluster),
s AS (
  SELECT cl.movie_id, cl.cluster,
         exp(-CAST(sz.size AS DOUBLE) / (SELECT max(size) FROM sz)) AS s
  FROM cl JOIN sz USING (cluster))
SELECT movie_id, cluster, s / sum(s) OVER (PARTITION BY movie_id) AS weight FROM s
