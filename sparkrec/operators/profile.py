"""Profiling aggregates over valid ratings and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ELEMENTS = ("user_id", "movie_id")


def check_element(element: str) -> str:
    if element not in ELEMENTS:
        raise ValueError(f"element must be one of {ELEMENTS}, not {element!r}")
    return element


def rating_totals(r: DataFrame) -> DataFrame:
    """One row: ratings, distinct users and distinct movies.

    Users and movies are counted from one row each, so no task holds pairs of both.
    """
    def counted(key: str) -> DataFrame:
        return r.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))

    users = counted("user_id").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n_ratings"),
                                   F.count("user_id").alias("n_users"))
    return users.crossJoin(counted("movie_id").agg(F.count("movie_id").alias("n_movies")))


def matrix_shape(r: DataFrame) -> DataFrame:
    """Shape index (movies / users) and sparsity 1 - n / (users * movies)."""
    t = rating_totals(r)
    u, m, n = (F.col(c).cast("double") for c in ("n_users", "n_movies", "n_ratings"))
    return t.select(F.try_divide(m, u).alias("shape"),
                    (F.lit(1.0) - F.try_divide(n, u * m)).alias("sparsity"))


def count_ratings(r: DataFrame, element: str = "movie_id") -> DataFrame:
    """Ratings per distinct value of ``element``: columns id, n_ratings."""
    check_element(element)
    return r.groupBy(F.col(element).alias("id")).agg(F.count(F.lit(1)).alias("n_ratings"))


def activity_histogram(r: DataFrame, element: str = "movie_id") -> DataFrame:
    """How many entities have exactly n ratings, for every n that occurs."""
    return (count_ratings(r, element).groupBy("n_ratings")
            .agg(F.count(F.lit(1)).alias("n_entities")))


def rating_distribution(r: DataFrame) -> DataFrame:
    """Occurrences of each rating value."""
    return r.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def approx_rating_totals(r: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar year of ``rated_at``: exact ratings, approximate distinct users and movies.

    The HyperLogLog++ sketches merge map-side, so the whole log is profiled
    in one pass without a distinct shuffle.  Estimates are capped by the
    exact row count.
    """
    g = r.groupBy(F.year("rated_at").alias("year")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.approx_count_distinct("user_id", rsd).alias("_u"),
        F.approx_count_distinct("movie_id", rsd).alias("_m"))
    return g.select("year", "n_ratings",
                    F.least("_u", "n_ratings").alias("n_users"),
                    F.least("_m", "n_ratings").alias("n_movies"))
