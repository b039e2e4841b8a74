-- One overlapping cluster per exported genre, listing its movies.
SELECT DISTINCT genre AS cluster, movie_id FROM genre_rows
