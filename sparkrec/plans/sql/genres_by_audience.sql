-- Each movie's three nearest genre clusters by cosine distance of their raters, with weights that sum to 1.
WITH {{R}},
clusters AS (SELECT DISTINCT genre AS cluster, movie_id FROM genre_rows),
size AS (SELECT cluster, count(DISTINCT movie_id) AS n FROM clusters JOIN R USING (movie_id) GROUP BY cluster),
center AS (SELECT cluster, user_id, sum(rating) / any_value(n) AS value
           FROM R JOIN clusters USING (movie_id) JOIN size USING (cluster) GROUP BY cluster, user_id),
long AS (SELECT cluster, sqrt(sum(value * value)) AS norm FROM center GROUP BY cluster),
movie AS (SELECT movie_id, sqrt(sum(rating * rating)) AS norm FROM R GROUP BY movie_id),
dots AS (SELECT movie_id, cluster, sum(rating * value) AS dot FROM R JOIN center USING (user_id) GROUP BY movie_id, cluster),
d AS (SELECT movie.movie_id, long.cluster, 1 - coalesce(dot, 0) / (movie.norm * long.norm) AS d
      FROM movie CROSS JOIN long
           LEFT JOIN dots ON dots.movie_id = movie.movie_id AND dots.cluster = long.cluster),
m AS (SELECT movie_id, max(d) AS m FROM d GROUP BY movie_id),
s AS (SELECT movie_id, cluster, CASE WHEN m < 1e-8 THEN 1.0 ELSE exp(-d / m) END AS s FROM d JOIN m USING (movie_id)),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(s, 9) DESC, cluster) AS place FROM s)
         WHERE place <= 3)
SELECT movie_id, cluster, s / sum(s) OVER (PARTITION BY movie_id) AS weight, place = 1 AS is_main,
       EXISTS (SELECT 1 FROM clusters c WHERE c.movie_id = kept.movie_id AND c.cluster = kept.cluster) AS labelled
FROM kept
