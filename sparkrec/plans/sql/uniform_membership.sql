-- Each movie's weight split equally over its distinct genres.
WITH cl AS (SELECT DISTINCT genre AS cluster, movie_id FROM genre_rows)
SELECT movie_id, cluster, 1.0 / count(*) OVER (PARTITION BY movie_id) AS weight FROM cl
