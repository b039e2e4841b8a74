"""Catalog operators: genre lists, release years and genre clusters.

Titles repeat across movies, so every operator keys on ``movie_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.functions.expressions import GENRE_VOCABULARY, NO_GENRES


def _canonical_map() -> Column:
    pairs = []
    for name in GENRE_VOCABULARY:
        pairs += [F.lit(name.lower()), F.lit(name)]
    return F.create_map(*pairs)


def genre_names(genres: str | Column = "genres") -> Column:
    """The movie's genre names: split on '|', trimmed, empties dropped, deduplicated.

    A name equal to a vocabulary name ignoring case takes the vocabulary
    spelling; other names stay as trimmed.  A null list, or one left empty,
    becomes the single name '(no genres listed)'.
    """
    g = F.col(genres) if isinstance(genres, str) else genres
    canon = _canonical_map()
    names = F.transform(F.split(g, r"\|"), lambda x: F.trim(x))
    names = F.filter(names, lambda x: x != "")
    names = F.array_distinct(F.transform(names, lambda x: F.coalesce(canon[F.lower(x)], x)))
    return (F.when(g.isNull() | (F.size(names) == 0), F.array(F.lit(NO_GENRES)))
             .otherwise(names))


def explode_genres(movies: DataFrame) -> DataFrame:
    """One row per movie and distinct genre: movie_id, title, genre."""
    return movies.select("movie_id", "title", F.explode(genre_names("genres")).alias("genre"))


def release_year(title: str | Column = "title") -> Column:
    """The four digits of a '(dddd)' at the very end of the trimmed title, else null."""
    t = F.col(title) if isinstance(title, str) else title
    y = F.regexp_extract(F.trim(t), r"\((\d{4})\)$", 1)
    return F.when(y == "", F.lit(None).cast("int")).otherwise(y.cast("int"))


def genre_count(genres: str | Column = "genres") -> Column:
    """Distinct genre names ignoring case; '(no genres listed)' and null count 0."""
    g = F.col(genres) if isinstance(genres, str) else genres
    names = F.transform(F.split(g, r"\|"), lambda x: F.lower(F.trim(x)))
    names = F.filter(names, lambda x: (x != "") & (x != NO_GENRES.lower()))
    return F.coalesce(F.size(F.array_distinct(names)), F.lit(0)).cast("int")


def catalog_with_years(movies: DataFrame) -> DataFrame:
    """Each movie with its parsed release year and genre count."""
    return movies.select("movie_id", "title", release_year("title").alias("year"),
                         F.when(F.col("genres").isNull(), F.lit(0))
                          .otherwise(genre_count("genres")).alias("n_genres"))


def catalog_profile(movies: DataFrame) -> DataFrame:
    """Movies and distinct titles per genre, plus a total row with genre null."""
    per_genre = (explode_genres(movies).groupBy("genre")
                 .agg(F.countDistinct("movie_id").alias("n_movies"),
                      F.countDistinct("title").alias("n_titles")))
    total = movies.agg(F.lit(None).cast("string").alias("genre"),
                       F.count(F.lit(1)).alias("n_movies"),
                       F.countDistinct("title").alias("n_titles"))
    return per_genre.unionByName(total)


def genre_clusters(genre_rows: DataFrame) -> DataFrame:
    """One overlapping cluster per genre: distinct (cluster, movie_id)."""
    return genre_rows.select(F.col("genre").alias("cluster"), "movie_id").distinct()


def cluster_sizes(clusters: DataFrame, vocabulary: list[str] | None = None) -> DataFrame:
    """Movies per cluster, keeping every vocabulary genre even when empty."""
    spark = clusters.sparkSession
    names = vocabulary if vocabulary is not None else GENRE_VOCABULARY
    vocab = spark.createDataFrame([(n,) for n in names], "cluster string")
    sizes = clusters.groupBy("cluster").agg(F.countDistinct("movie_id").alias("n_movies"))
    return (vocab.join(sizes, "cluster", "full_outer")
                 .select("cluster", F.coalesce("n_movies", F.lit(0)).cast("long").alias("n_movies")))


def cluster_numbers(clusters: DataFrame) -> DataFrame:
    """Number clusters 0, 1, ... by ascending name: cluster, c.

    The cluster list is a genre vocabulary, bounded in size, so one ordered
    window over its distinct names is cheap.
    """
    from pyspark.sql import Window

    names = clusters.select("cluster").distinct()
    return names.withColumn("c", (F.row_number().over(Window.orderBy("cluster")) - 1).cast("int"))
