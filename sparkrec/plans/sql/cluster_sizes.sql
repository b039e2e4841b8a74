-- Movies per genre cluster, every vocabulary genre kept even if empty.
WITH vocab(cluster) AS (
  VALUES ('Action'), ('Adventure'), ('Animation'), ('Children'), ('Comedy'), ('Crime'),
         ('Documentary'), ('Drama'), ('Fantasy'), ('Film-Noir'), ('Horror'), ('IMAX'),
         ('Musical'), ('Mystery'), ('Romance'), ('Sci-Fi'), ('Thriller'), ('War'), ('Western')
), sizes AS (
  SELECT genre AS cluster, count(DISTINCT movie_id) AS n_movies FROM genre_rows GROUP BY genre
), names AS (SELECT cluster FROM vocab UNION SELECT cluster FROM sizes)
SELECT n.cluster, coalesce(s.n_movies, 0) AS n_movies
FROM names n LEFT JOIN sizes s ON n.cluster = s.cluster
