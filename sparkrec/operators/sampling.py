"""Activity filters and exact-size random draws.

Draws order rows by a seeded 64-bit hash of their key and take the first
``size``; ``flag_first`` does this without a single-task global sort.  The
same seed therefore gives the same rows whatever the partitioning, and every
subset of that size is equally likely (up to hash quality).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.functions.expressions import seeded_hash
from sparkrec.operators.profile import activity_histogram, check_element, count_ratings
from sparkrec.operators.ranking import flag_first

COLS = ["user_id", "movie_id", "rating"]


def activity_threshold(r: DataFrame, element: str = "user_id", n: int = 100000,
                       fewer_gives_smallest: bool = True) -> DataFrame:
    """One row: min_ratings t and n_kept.

    t is the largest count such that at least n entities have t or more
    ratings.  With fewer than n entities, t is the smallest count (or 1 when
    ``fewer_gives_smallest`` is false).  The search runs over the histogram of
    counts, whose size is bounded by the number of distinct counts.
    """
    hist = activity_histogram(r, element)
    w = Window.orderBy(F.col("n_ratings").desc()).rowsBetween(Window.unboundedPreceding,
                                                              Window.currentRow)
    ge = hist.withColumn("n_ge", F.sum("n_entities").over(w))
    enough = F.col("n_ge") >= n
    # n_ge falls as the count rises, so the qualifying row with the largest
    # count has the smallest n_ge: that is how many entities t keeps.
    picked = ge.agg(
        F.max(F.when(enough, F.col("n_ratings"))).alias("_t"),
        F.min(F.when(enough, F.col("n_ge"))).alias("_kept"),
        F.min("n_ratings").alias("_min"),
        F.max("n_ge").alias("_all"))
    fallback = F.col("_min") if fewer_gives_smallest else F.lit(1).cast("long")
    return picked.select(F.coalesce(F.col("_t"), fallback).cast("long").alias("min_ratings"),
                         F.coalesce(F.col("_kept"), F.col("_all"), F.lit(0)).cast("long")
                          .alias("n_kept"))


def filter_most_active(r: DataFrame, element: str = "user_id", n: int = 100000,
                       fewer_gives_smallest: bool = True) -> DataFrame:
    """The ratings of entities with at least t ratings (t as in ``activity_threshold``)."""
    check_element(element)
    t = activity_threshold(r, element, n, fewer_gives_smallest).first()["min_ratings"]
    active = count_ratings(r, element).filter(F.col("n_ratings") >= t).select(
        F.col("id").alias(element))
    return r.join(active, element, "left_semi")


def reduce_ratings(r: DataFrame, n_items: int = 1600, n_users: int = 100000) -> DataFrame:
    """Popular movies first, then active users among what remains; one pass each."""
    by_movie = filter_most_active(r, "movie_id", n_items)
    return filter_most_active(by_movie, "user_id", n_users).select(*COLS)


def separate_rare(r: DataFrame, element: str = "movie_id", min_ratings: int = 1) -> DataFrame:
    """Flag ratings whose element has at most ``min_ratings`` ratings (inclusive)."""
    counts = count_ratings(r, element).withColumnRenamed("id", element)
    return (r.join(counts, element)
             .withColumn("rare", F.col("n_ratings") <= min_ratings)
             .select(*COLS, "rare"))


def sample_entities(r: DataFrame, element: str = "user_id", size: int = 10000,
                    seed: int = 0) -> DataFrame:
    """All ratings of exactly min(size, distinct entities) randomly drawn entities."""
    check_element(element)
    ids = r.select(element).distinct()
    drawn = flag_first(ids, [], seeded_hash(seed, f"entity:{element}", element),
                       lambda n: F.least(n, F.lit(int(size))),
                       tiebreak=[F.col(element)], flag_col="_pick", hashed=True)
    chosen = drawn.filter("_pick").select(element)
    return r.join(chosen, element, "left_semi")


def sample_rows(r: DataFrame, n: int = 1100000, seed: int = 0, salt: str = "rows") -> DataFrame:
    """Exactly min(n, rows) distinct rows drawn without replacement."""
    drawn = flag_first(r, [], seeded_hash(seed, salt, "user_id", "movie_id"),
                       lambda total: F.least(total, F.lit(int(n))),
                       tiebreak=[F.col("user_id"), F.col("movie_id")], flag_col="_pick",
                       hashed=True)
    return drawn.filter("_pick").drop("_pick")


def sampled_dataset(r: DataFrame, min_user_ratings: int = 3, n: int = 1100000,
                    seed: int = 0) -> DataFrame:
    """Drop users with few ratings, draw n rows, then drop users left with one row."""
    counts = count_ratings(r, "user_id").filter(F.col("n_ratings") > min_user_ratings)
    busy = r.join(counts.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    drawn = sample_rows(busy.select(*COLS), n, seed)
    left = count_ratings(drawn, "user_id").filter(F.col("n_ratings") >= 2)
    return drawn.join(left.select(F.col("id").alias("user_id")), "user_id", "left_semi").select(*COLS)


def small_dataset(r: DataFrame, n_movies: int = 1600, n_active: int = 100000,
                  n_users: int = 10000, seed: int = 0) -> DataFrame:
    """The development set: draw movies, keep the most active raters, draw raters."""
    movies = sample_entities(r.select(*COLS), "movie_id", n_movies, seed)
    active = filter_most_active(movies, "user_id", n_active, fewer_gives_smallest=False)
    return sample_entities(active, "user_id", n_users, seed).select(*COLS)
