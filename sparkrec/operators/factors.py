"""Factor models as tables, per-cluster scoring and membership-weighted blends.

A factor model is three tables keyed by a ``cluster`` column: the cluster's
mean, its user rows (bias and factor vector) and its movie rows.  A single
model is the one-cluster case.  Prediction for (u, i) in cluster c is
``mu_c + b_u,c + b_i,c + p_u,c . q_i,c``: an unseen side adds 0, the product
needs both sides, and a cluster without training rows contributes 0.  The
same tables hold learned factors (``sparkrec.operators.mf``) or the fixed
stand-in factors used to check blends exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.functions.expressions import dot, standin_factor
from sparkrec.operators.baseline import fit_baseline
from sparkrec.session import materialize


@dataclass(frozen=True)
class FactorModel:
    """``means``: cluster, mu, n.  ``users``: cluster, user_id, b_u, p.  ``movies``: cluster, movie_id, b_i, q."""

    means: DataFrame
    users: DataFrame
    movies: DataFrame

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``_full`` (the full prediction) and ``_mub`` (mean plus user bias).

        ``pairs`` holds user_id, movie_id and cluster (plus any other columns).
        """
        joined = (pairs.join(self.means.select("cluster", "mu"), "cluster", "left")
                       .join(self.users.select("cluster", "user_id", "b_u", "p"),
                             ["cluster", "user_id"], "left")
                       .join(self.movies.select("cluster", "movie_id", "b_i", "q"),
                             ["cluster", "movie_id"], "left"))
        prod = F.when(F.col("p").isNotNull() & F.col("q").isNotNull(), dot("p", "q")).otherwise(F.lit(0.0))
        mub = F.coalesce("mu", F.lit(0.0)) + F.coalesce("b_u", F.lit(0.0))
        full = mub + F.coalesce("b_i", F.lit(0.0)) + prod
        return (joined.withColumn("_full", full).withColumn("_mub", mub)
                      .drop("mu", "b_u", "b_i", "p", "q"))

    def predict(self, pairs: DataFrame, cold_start: str = "fallback", out: str = "prediction",
                cluster: int | str = 0) -> DataFrame:
        """Predict (user_id, movie_id) rows with a one-cluster model.

        ``cold_start='null'`` gives a null prediction when either side is unseen.
        """
        if cold_start not in ("fallback", "null"):
            raise ValueError("cold_start must be 'fallback' or 'null'")
        cols = pairs.columns
        scored = self.score(pairs.withColumn("cluster", F.lit(cluster)))
        pred = F.col("_full")
        if cold_start == "null":
            known_u = self.users.select("user_id", F.lit(True).alias("_ku"))
            known_i = self.movies.select("movie_id", F.lit(True).alias("_ki"))
            scored = scored.join(known_u, "user_id", "left").join(known_i, "movie_id", "left")
            pred = F.when(F.col("_ku") & F.col("_ki"), pred)
        return scored.select(*cols, pred.alias(out))


def cluster_biases(train: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per-cluster baselines of (cluster, user_id, movie_id, rating) rows.

    Returns (means: cluster, mu, n), (users: cluster, user_id, b_u, n_u) and
    (movies: cluster, movie_id, b_i, n_i).  All clusters are fitted by the
    same three partial aggregates keyed by the cluster.
    """
    means = train.groupBy("cluster").agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n"))
    mus = means.select("cluster", "mu")

    def side(key: str, bias: str, n: str) -> DataFrame:
        s = train.groupBy("cluster", key).agg(F.avg("rating").alias("_m"), F.count(F.lit(1)).alias(n))
        return s.join(mus, "cluster").select("cluster", key, (F.col("_m") - F.col("mu")).alias(bias), n)

    return means, side("user_id", "b_u", "n_u"), side("movie_id", "b_i", "n_i")


def learned_biases(train: DataFrame, penalty: float = 3.0, steps: int = 4) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per-cluster biases fitted to each other, in the form of ``cluster_biases``.

    The user biases are fitted to what the movie biases leave and the other way round, ``steps``
    times.  ``penalty`` acts like so many further ratings at the cluster's mean: a user or movie with
    few ratings keeps a small bias, which predicts new ratings better than its plain mean.
    """
    means = materialize(train.groupBy("cluster").agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n")),
                        "cluster_means")
    off = materialize(train.join(means, "cluster").select(
        "cluster", "user_id", "movie_id", (F.col("rating") - F.col("mu")).alias("_off")), "cluster_offsets")

    def fit(key: str, bias: str, n: str, left: Column, rows: DataFrame) -> DataFrame:
        return materialize(rows.groupBy("cluster", key).agg(
            (F.sum(left) / (F.count(F.lit(1)) + F.lit(penalty))).alias(bias), F.count(F.lit(1)).alias(n)), bias)

    users = fit("user_id", "b_u", "n_u", F.col("_off"), off)
    for _ in range(steps):
        movies = fit("movie_id", "b_i", "n_i", F.col("_off") - F.col("b_u"), off.join(users, ["cluster", "user_id"]))
        users = fit("user_id", "b_u", "n_u", F.col("_off") - F.col("b_i"), off.join(movies, ["cluster", "movie_id"]))
    return means, users, movies


def biases_as_rows(means: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """The per-cluster baselines as rows ``cluster, side, id, value, n_ratings``."""
    g = means.select("cluster", F.lit("global").alias("side"), F.lit(None).cast("long").alias("id"),
                     F.col("mu").alias("value"), F.col("n").alias("n_ratings"))
    u = users.select("cluster", F.lit("user").alias("side"), F.col("user_id").alias("id"),
                     F.col("b_u").alias("value"), F.col("n_u").alias("n_ratings"))
    m = movies.select("cluster", F.lit("movie").alias("side"), F.col("movie_id").alias("id"),
                      F.col("b_i").alias("value"), F.col("n_i").alias("n_ratings"))
    return g.unionByName(u).unionByName(m)


def standin_vector(id_col: str | Column, cluster: Column | int = 0, rank: int = 4) -> Column:
    """Stand-in factors ``((id * (f + 3) + 5 c) mod 17 - 8) / 16`` for f < rank."""
    return F.array(*[standin_factor(id_col, f, cluster) for f in range(rank)])


def standin_model(train: DataFrame, numbers: DataFrame | None = None, rank: int = 4) -> FactorModel:
    """Per-cluster baselines plus fixed stand-in factors for every id seen in the cluster.

    ``train`` holds cluster, user_id, movie_id, rating.  ``numbers`` maps
    cluster to its integer number c (cluster, c); without it the cluster
    column itself is the number.
    """
    means, users, movies = cluster_biases(train)
    if numbers is not None:
        num = numbers.select("cluster", "c")
        users, movies = users.join(num, "cluster"), movies.join(num, "cluster")
    else:
        users = users.withColumn("c", F.col("cluster").cast("long"))
        movies = movies.withColumn("c", F.col("cluster").cast("long"))
    users = users.withColumn("p", standin_vector("user_id", F.col("c"), rank)).drop("c")
    movies = movies.withColumn("q", standin_vector("movie_id", F.col("c"), rank)).drop("c")
    return FactorModel(means, users, movies)


def single_cluster(train: DataFrame) -> DataFrame:
    """Training rows tagged with the one cluster 0."""
    return train.select(F.lit(0).alias("cluster"), "user_id", "movie_id", "rating")


def blend(test: DataFrame, membership: DataFrame, model: FactorModel, train: DataFrame,
          main_bias: bool = False) -> DataFrame:
    """Membership-weighted blend of per-cluster predictions for test rows.

    ``membership``: movie_id, cluster, weight and (for ``main_bias``) is_main.
    Plain blend: sum of w_c * pred_c.  ``main_bias``: the main cluster gives
    its full prediction, the other kept clusters only mu_c + b_u,c.  A movie
    without membership gets the global baseline fitted on ``train``
    (user_id, movie_id, rating).  Returns the test rows with ``prediction``.
    """
    cols = ["user_id", "movie_id", "rating"]
    mcols = ["movie_id", "cluster", "weight"] + (["is_main"] if main_bias else [])
    pairs = test.select("user_id", "movie_id").join(membership.select(*mcols), "movie_id")
    scored = model.score(pairs)
    part = F.col("_full")
    if main_bias:
        part = F.when(F.col("is_main"), F.col("_full")).otherwise(F.col("_mub"))
    agg = (scored.groupBy("user_id", "movie_id")
                 .agg(F.sum(F.col("weight") * part).alias("_blend")))
    base = fit_baseline(train.select(*cols)).predict(test.select(*cols), out="_base")
    return (base.join(agg, ["user_id", "movie_id"], "left")
                .select(*cols, F.coalesce("_blend", "_base").alias("prediction")))
