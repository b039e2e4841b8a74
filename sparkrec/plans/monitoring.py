"""Jobs that watch models over time: backtests, weak clusters and the placing of new movies."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrec.functions.expressions import round9
from sparkrec.operators.baseline import fit_baseline
from sparkrec.operators.catalog import genre_clusters, genre_names
from sparkrec.operators.factors import cluster_biases
from sparkrec.operators.ratings import train_test
from sparkrec.plans.common import holdout, valid
from sparkrec.session import materialize
from sparkrec.sources.tables import read_genre_rows, read_movies

BEFORE_ALL_YEARS = -1_000_000


def _utc_year(ts: str) -> Column:
    return F.year(F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int")))


def _rmse(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the baseline on each year's ratings, fitted on all earlier ones.

    Ratings are summed per user, movie and year once; running sums over the years then give every
    year's model, so the log is not read again for each year.  Undated ratings train all years.
    """
    r = valid(spark, data_dir, with_time=True)
    r = materialize(r.select("user_id", "movie_id", "rating",
                             F.coalesce(_utc_year("rated_at"), F.lit(BEFORE_ALL_YEARS)).alias("year")),
                    "dated_ratings")

    def earlier(keys: list[str], name: str) -> DataFrame:
        before = Window.partitionBy(*keys).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
        sums = r.groupBy(*keys, "year").agg(F.sum("rating").alias("_s"), F.count("*").alias("_c"))
        return sums.select(*keys, "year", (F.sum("_s").over(before) / F.sum("_c").over(before)).alias(name),
                           F.coalesce(F.sum("_c").over(before), F.lit(0)).alias(f"n_{name}"))

    test = (r.where(F.col("year") != BEFORE_ALL_YEARS)
             .join(earlier([], "mu"), "year")
             .join(earlier(["user_id"], "user"), ["user_id", "year"])
             .join(earlier(["movie_id"], "movie"), ["movie_id", "year"]))
    guess = (F.col("mu") + F.coalesce(F.col("user") - F.col("mu"), F.lit(0.0))
             + F.coalesce(F.col("movie") - F.col("mu"), F.lit(0.0)))
    return test.groupBy("year").agg(
        F.max("n_mu").alias("n_train"), F.count("*").alias("n_test"),
        F.count_if(F.col("n_user") == 0).alias("n_new_user"),
        F.count_if(F.col("n_movie") == 0).alias("n_new_movie"),
        _rmse(guess - F.col("rating")).alias("rmse"),
        _rmse(F.col("mu") - F.col("rating")).alias("rmse_mean"))


def cluster_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error of each genre cluster's own baseline beside the global one.

    ``worse`` marks the clusters whose own model should be retrained.
    """
    train, test = train_test(holdout(spark, data_dir))
    clusters = genre_clusters(read_genre_rows(spark, data_dir))
    means, users, movies = cluster_biases(train.join(clusters, "movie_id"))
    scored = (fit_baseline(train).predict(test, out="_global").join(clusters, "movie_id")
              .join(means.select("cluster", "mu"), "cluster", "left")
              .join(users.select("cluster", "user_id", "b_u"), ["cluster", "user_id"], "left")
              .join(movies.select("cluster", "movie_id", "b_i"), ["cluster", "movie_id"], "left"))
    own = F.col("mu") + F.coalesce("b_u", F.lit(0.0)) + F.coalesce("b_i", F.lit(0.0))
    errors = scored.groupBy("cluster").agg(
        F.count("*").alias("n_test"), _rmse(own - F.col("rating")).alias("rmse"),
        _rmse(F.col("_global") - F.col("rating")).alias("rmse_global"))
    return (clusters.groupBy("cluster").agg(F.count("*").alias("n_movies"))
            .join(means.select("cluster", F.col("n").alias("n_train")), "cluster", "left")
            .join(errors, "cluster", "left")
            .select("cluster", "n_movies", F.coalesce("n_train", F.lit(0)).alias("n_train"),
                    F.coalesce("n_test", F.lit(0)).alias("n_test"), "rmse", "rmse_global",
                    (round9("rmse") > round9("rmse_global")).alias("worse")))


def place_new_movies(spark: SparkSession, data_dir: str, k_prime: int = 3,
                     penalty: float = 1.0) -> DataFrame:
    """Weights in the genre clusters for movies that the genre export lacks.

    A movie is a vector of its genres and a cluster the mean vector of its movies; the nearest
    clusters by cosine distance share the weight.  The centroids form a genre by genre table,
    the only thing that reaches the driver.
    """
    clusters = genre_clusters(read_genre_rows(spark, data_dir))
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("_n"))
    shares = (clusters.join(clusters.withColumnRenamed("cluster", "genre"), "movie_id")
              .groupBy("cluster", "genre").agg(F.count("*").alias("_k")).join(sizes, "cluster"))
    centroids: dict[str, dict[str, float]] = {}
    for row in shares.collect():
        centroids.setdefault(row.cluster, {})[row.genre] = row._k / row._n
    new = (read_movies(spark, data_dir).join(clusters, "movie_id", "left_anti")
           .select("movie_id", F.array_distinct(genre_names("genres")).alias("_g")))

    def distance(centroid: dict[str, float]) -> Column:
        norm = math.sqrt(sum(v * v for v in centroid.values()))
        shared = [F.when(F.array_contains("_g", g), v / norm).otherwise(0.0) for g, v in centroid.items()]
        return 1 - sum(shared, F.lit(0.0)) / F.sqrt(F.size("_g"))

    if not centroids:
        return new.select("movie_id", F.lit("").alias("cluster"), F.lit(0.0).alias("weight"),
                          F.lit(False).alias("is_main")).limit(0)
    far = F.array(*[F.struct(F.lit(c).alias("cluster"), distance(v).alias("d"))
                    for c, v in sorted(centroids.items())])
    near = materialize(new.select("movie_id", far.alias("_far")), "movie_distances").withColumn(
        "_most", F.array_max(F.transform("_far", lambda x: x["d"])))
    scored = F.transform("_far", lambda x: F.struct(
        F.when(F.col("_most") < 1e-8, F.lit(1.0)).otherwise(F.exp(-penalty * x["d"] / F.col("_most"))).alias("s"),
        x["cluster"].alias("cluster")))
    ordered = F.sort_array(F.transform(scored, lambda x: F.struct(
        (-F.round(x["s"], 9)).alias("o"), x["cluster"].alias("cluster"), x["s"].alias("s"))))
    kept = near.select("movie_id", F.slice(ordered, 1, k_prime).alias("_kept"))
    total = F.aggregate("_kept", F.lit(0.0), lambda a, x: a + x["s"])
    return kept.select("movie_id", total.alias("_t"), F.posexplode("_kept").alias("_at", "_c")).select(
        "movie_id", "_c.cluster", (F.col("_c.s") / F.col("_t")).alias("weight"), (F.col("_at") == 0).alias("is_main"))
