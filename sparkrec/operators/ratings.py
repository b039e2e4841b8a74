"""Valid ratings and the holdout splits every model is evaluated on.

The raw log re-delivers rows, re-rates pairs and carries invalid values.  The
*valid ratings* R keep rows with a movie and a half-star rating, and collapse
each ``(user_id, movie_id)`` to its latest rating (a missing time is the
oldest; at equal times the higher rating wins).  Exact re-deliveries
therefore count once, and the result does not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.functions.expressions import (
    MISSING_TIME_MICROS,
    RATING_SCALE,
    is_valid_rating,
    time_key,
)

PAIR = ["user_id", "movie_id"]


def invalid_reason() -> Column:
    """Why a raw row is quarantined, or null for a valid row."""
    r = F.col("rating")
    return (F.when(F.col("movie_id").isNull(), F.lit("null_movie_id"))
             .when(r.isNull(), F.lit("null_rating"))
             .when((r < RATING_SCALE[0]) | (r > RATING_SCALE[-1]) | F.isnan(r), F.lit("off_scale"))
             .when(~is_valid_rating(r), F.lit("off_grid"))
             .otherwise(F.lit(None).cast("string")))


def quarantine(raw: DataFrame) -> DataFrame:
    """The invalid raw rows with a ``reason`` column."""
    return raw.withColumn("reason", invalid_reason()).filter(F.col("reason").isNotNull())


def _packed(rating: Column, ts: Column) -> Column:
    # Latest time first, then the higher rating: both fit in one long
    # (time in micro-seconds shifted left by 4 bits, twice the rating below),
    # so the collapse is a plain hash aggregate over a long maximum.
    return F.shiftleft(time_key(ts), 4) + (rating * 2).cast("long")


def collapse_latest(valid: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per (user_id, movie_id): the latest rating, higher rating on ties.

    Few pairs repeat, so rows are not combined before they are dealt.  They are dealt by user: what
    is then counted, ranked or split per user needs no further shuffle.  A user has at most one row
    per movie, so no part of the result outgrows a task.  Sorted rows take less memory than a table
    of all pairs, and the order by user serves later steps.  ``parts`` is the number of partitions.
    """
    latest = Window.partitionBy(*PAIR).orderBy(F.col("_p").desc())
    packed = valid.select(*PAIR, _packed(F.col("rating"), F.col("rated_at")).alias("_p"))
    dealt = packed.repartition(parts, "user_id") if parts else packed.repartition("user_id")
    agg = dealt.withColumn("_at", F.row_number().over(latest)).where("_at = 1")
    micros = F.shiftright(F.col("_p"), 4)
    return agg.select(
        "user_id", "movie_id",
        (F.col("_p").bitwiseAND(F.lit(15)).cast("double") / 2.0).alias("rating"),
        F.when(micros == MISSING_TIME_MICROS, F.lit(None).cast("timestamp"))
         .otherwise(F.timestamp_micros(micros)).alias("rated_at"),
    )


def valid_ratings(raw: DataFrame, with_time: bool = True, parts: int | None = None) -> DataFrame:
    """R: valid rows collapsed to one latest rating per (user_id, movie_id), in ``parts`` partitions by user."""
    valid = raw.filter(F.col("movie_id").isNotNull() & is_valid_rating("rating"))
    out = collapse_latest(valid.select("user_id", "movie_id", "rating", "rated_at"), parts)
    return out if with_time else out.drop("rated_at")


def latest_holdout(r: DataFrame) -> DataFrame:
    """Holdout H: each user with at least 2 ratings puts the latest one in test.

    Latest means the largest time (a missing time is the oldest), ties going to
    the larger movie_id.  Adds ``split`` ('train' or 'test') to every row of R.
    """
    user = Window.partitionBy("user_id")
    last = F.max(F.struct(time_key("rated_at").alias("t"), F.col("movie_id").alias("m"))).over(user)
    flagged = r.withColumns({"_n": F.count(F.lit(1)).over(user), "_last": last["m"]})
    is_test = (F.col("_n") >= 2) & (F.col("movie_id") == F.col("_last"))
    return (flagged.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train")))
                   .drop("_n", "_last"))


def fraction_holdout(r: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Holdout H20: a user with n >= 2 ratings puts its latest q in test.

    q = max(1, min(n - 1, floor(fraction * n + 0.5))); order is time descending
    (missing oldest), then larger movie_id.  Adds ``split`` to every row of R.
    """
    def quota(n: Column) -> Column:
        q = F.greatest(F.lit(1), F.least(n - 1, F.floor(n * fraction + 0.5)))
        return F.when(n >= 2, q).otherwise(F.lit(0))

    user = Window.partitionBy("user_id")
    latest = user.orderBy(time_key("rated_at").desc(), F.col("movie_id").desc())
    placed = r.withColumns({"_at": F.row_number().over(latest), "_n": F.count(F.lit(1)).over(user)})
    return (placed.withColumn("split", F.when(F.col("_at") <= quota(F.col("_n")), F.lit("test"))
                                        .otherwise(F.lit("train")))
                  .drop("_at", "_n"))


def train_test(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The train and test sides of a split DataFrame."""
    return (split_df.filter(F.col("split") == "train").drop("split"),
            split_df.filter(F.col("split") == "test").drop("split"))
