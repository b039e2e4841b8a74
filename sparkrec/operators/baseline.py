"""The bias baseline: a global mean plus independent user and movie biases.

``pred = mu + (mean_u - mu) + (mean_i - mu)``.  The biases are unregularized
and fitted independently of each other, each by one aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BaselineModel:
    """A fitted baseline: ``mu`` and two bias tables keyed by id."""

    mu: float
    user_bias: DataFrame   # user_id, b_u, n_u
    movie_bias: DataFrame  # movie_id, b_i, n_i
    n: int = 0             # training rows behind mu

    def predict(self, pairs: DataFrame, cold_start: str = "fallback",
                out: str = "prediction") -> DataFrame:
        """Add ``mu + b_u + b_i`` to each (user_id, movie_id) row.

        ``cold_start='fallback'`` adds 0 for an unseen side; ``'null'`` gives a
        null prediction when either side is unseen.
        """
        if cold_start not in ("fallback", "null"):
            raise ValueError("cold_start must be 'fallback' or 'null'")
        # Users come last: predictions then lie by user, as most measures need them.
        joined = (pairs.join(self.movie_bias.select("movie_id", "b_i"), "movie_id", "left")
                       .join(self.user_bias.select("user_id", "b_u"), "user_id", "left"))
        full = F.lit(self.mu) + F.coalesce("b_u", F.lit(0.0)) + F.coalesce("b_i", F.lit(0.0))
        if cold_start == "null":
            full = F.when(F.col("b_u").isNull() | F.col("b_i").isNull(),
                          F.lit(None).cast("double")).otherwise(full)
        return joined.withColumn(out, full).drop("b_u", "b_i")

    def as_table(self) -> DataFrame:
        """The model as rows ``side, id, value, n_ratings``."""
        spark = self.user_bias.sparkSession
        glob = spark.range(1).select(
            F.lit("global").alias("side"), F.lit(None).cast("long").alias("id"),
            F.lit(self.mu).alias("value"), F.lit(self.n).cast("long").alias("n_ratings"))
        users = self.user_bias.select(F.lit("user").alias("side"), F.col("user_id").alias("id"),
                                      F.col("b_u").alias("value"), F.col("n_u").alias("n_ratings"))
        movies = self.movie_bias.select(F.lit("movie").alias("side"), F.col("movie_id").alias("id"),
                                        F.col("b_i").alias("value"), F.col("n_i").alias("n_ratings"))
        return glob.unionByName(users).unionByName(movies)


def fit_baseline(train: DataFrame) -> BaselineModel:
    """Fit the baseline on (user_id, movie_id, rating) rows.

    The mean is one scalar; each bias table is one partial aggregate.
    """
    row = train.agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n")).first()
    mu = float(row["mu"]) if row["mu"] is not None else 0.0
    users = train.groupBy("user_id").agg((F.avg("rating") - F.lit(mu)).alias("b_u"),
                                         F.count(F.lit(1)).alias("n_u"))
    movies = train.groupBy("movie_id").agg((F.avg("rating") - F.lit(mu)).alias("b_i"),
                                           F.count(F.lit(1)).alias("n_i"))
    return BaselineModel(mu, users, movies, int(row["n"]))
