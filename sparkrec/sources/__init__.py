"""Readers, writers and the batch ingest job."""

from sparkrec.sources.tables import (
    GENRE_ROWS_SCHEMA,
    MOVIES_SCHEMA,
    RATINGS_SCHEMA,
    load_catalog_csv,
    load_ratings_csv,
    read_genre_rows,
    read_movies,
    read_ratings,
    write_csv,
    write_table,
)

__all__ = [
    "GENRE_ROWS_SCHEMA",
    "MOVIES_SCHEMA",
    "RATINGS_SCHEMA",
    "load_catalog_csv",
    "load_ratings_csv",
    "read_genre_rows",
    "read_movies",
    "read_ratings",
    "write_csv",
    "write_table",
]
