"""User and movie biases that are fitted together, so that strict raters do not pull a movie down.

The biases minimize the squared error of ``mu + b_u + b_i`` plus a penalty times their squares.  For
given movie biases, the best user biases are shrunk means, so only the movie side is unknown: a
system of linear equations with one row per movie.  Conjugate gradients solve it; each step is two
grouped sums over the ratings, and only a few totals reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.session import materialize, parts_for


def _user_shares(ratings: DataFrame, values: DataFrame, penalty: float, parts: int) -> DataFrame:
    """Each user's shrunk mean of ``values`` (movie_id, v) over the movies that they rated.

    Shares lie by user in ``parts`` partitions, like written ratings, which then stay in place to meet them.
    """
    return ratings.join(values, "movie_id").select("user_id", "v").repartition(parts, "user_id").groupBy("user_id") \
        .agg((F.sum("v") / (F.count("*") + penalty)).alias("share"))


def _movie_sums(ratings: DataFrame, shares: DataFrame) -> DataFrame:
    return ratings.join(shares, "user_id").groupBy("movie_id").agg(F.sum("share").alias("total"))


def fit_joint_biases(ratings: DataFrame, penalty: float = 5.0, tolerance: float = 1e-8,
                     most_steps: int = 200) -> tuple[float, DataFrame, DataFrame]:
    """``mu``, user biases (user_id, b_u) and movie biases (movie_id, b_i, n_i, mean_rating).

    ``ratings`` has one row per user_id and movie_id; each step reads it twice, so it should be a
    written table.  Steps end when the equations' error is ``tolerance`` of what it was at first.
    """
    mu = ratings.agg(F.avg("rating")).first()[0] or 0.0
    rows = ratings.select("user_id", "movie_id", (F.col("rating") - mu).alias("off"))
    parts = parts_for(ratings.sparkSession, ratings.count())
    shrunk = rows.groupBy("user_id").agg((F.sum("off") / (F.count("*") + penalty)).alias("share"))
    state = rows.groupBy("movie_id").agg(F.count("*").alias("n_i"), F.sum("off").alias("off")) \
        .join(_movie_sums(rows, shrunk), "movie_id") \
        .select("movie_id", "n_i", "off", F.lit(0.0).alias("b_i"), (F.col("off") - F.col("total")).alias("error")) \
        .withColumn("step", F.col("error") / (F.col("n_i") + penalty))

    def total(table: DataFrame, *products: Column) -> list[float]:
        return [x or 0.0 for x in table.agg(*[F.sum(p) for p in products]).first()]

    scaled = F.col("error") * F.col("error") / (F.col("n_i") + penalty)
    state = materialize(state, "movie-biases")
    first = size = total(state, scaled)[0]
    for _ in range(most_steps):
        if size <= tolerance ** 2 * first:
            break
        shares = _user_shares(rows, state.select("movie_id", F.col("step").alias("v")), penalty, parts)
        moved = materialize(state.join(_movie_sums(rows, shares), "movie_id").withColumn(
            "change", (F.col("n_i") + penalty) * F.col("step") - F.col("total")).drop("total"), "movie-biases")
        length = size / total(moved, F.col("step") * F.col("change"))[0]
        moved = moved.withColumns({"b_i": F.col("b_i") + length * F.col("step"),
                                   "error": F.col("error") - length * F.col("change")}).drop("change")
        before, size = size, total(moved, scaled)[0]
        state = moved.withColumn("step", F.col("error") / (F.col("n_i") + penalty) + size / before * F.col("step"))
    movies = materialize(state.select("movie_id", "b_i", "n_i", (mu + F.col("off") / F.col("n_i")).alias("mean_rating")),
                         "movie-biases")
    left = rows.join(movies, "movie_id").groupBy("user_id")
    return mu, left.agg((F.sum(F.col("off") - F.col("b_i")) / (F.count("*") + penalty)).alias("b_u")), movies
