-- Movies and distinct titles per genre, and a total row with genre null.
WITH vocab(name) AS (
  VALUES ('Action'), ('Adventure'), ('Animation'), ('Children'), ('Comedy'), ('Crime'),
         ('Documentary'), ('Drama'), ('Fantasy'), ('Film-Noir'), ('Horror'), ('IMAX'),
         ('Musical'), ('Mystery'), ('Romance'), ('Sci-Fi'), ('Thriller'), ('War'), ('Western')
), parts AS (
  SELECT movie_id, title, trim(unnest(string_split(genres, '|'))) AS g FROM movies
  WHERE genres IS NOT NULL
), named AS (
  SELECT DISTINCT p.movie_id, p.title, coalesce(v.name, p.g) AS genre
  FROM parts p LEFT JOIN vocab v ON lower(p.g) = lower(v.name)
  WHERE p.g <> ''
), exploded AS (
  SELECT movie_id, title, genre FROM named
  UNION ALL
  SELECT movie_id, title, '(no genres listed)' FROM movies m
  WHERE NOT EXISTS (SELECT 1 FROM named n WHERE n.movie_id = m.movie_id)
)
SELECT genre, count(DISTINCT movie_id) AS n_movies, count(DISTINCT title) AS n_titles
FROM exploded GROUP BY genre
UNION ALL
SELECT NULL AS genre, count(*) AS n_movies, count(DISTINCT title) AS n_titles FROM movies
