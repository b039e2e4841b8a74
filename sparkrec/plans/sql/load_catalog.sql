-- Each movie with its release year and distinct genre count.
SELECT movie_id, title,
       CAST(NULLIF(regexp_extract(trim(title), '\((\d{4})\)$', 1), '') AS INTEGER) AS year,
       CAST(coalesce(len(list_distinct(list_filter(
            list_transform(string_split(genres, '|'), lambda x: lower(trim(x))),
            lambda x: x <> '' AND x <> '(no genres listed)'))), 0) AS INTEGER) AS n_genres
FROM movies
