"""Multi-entity jobs: cluster memberships, per-cluster baselines and blended predictions.

The blends here use the fixed stand-in factors, so their values are exact
and checkable; the learned versions live in ``sparkrec.plans.models``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.operators import factors as fx
from sparkrec.operators import membership as mb
from sparkrec.operators.catalog import cluster_numbers, genre_clusters
from sparkrec.operators.ratings import train_test
from sparkrec.plans.common import holdout, valid, valid_table
from sparkrec.sources.tables import read_genre_rows, read_movies

COLS = ["user_id", "movie_id", "rating"]

# Stand-in centroids are the vectors of this many smallest movie ids.
STANDIN_CENTROIDS = 8


def _genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_clusters(read_genre_rows(spark, data_dir))


def uniform_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    return mb.uniform_membership(_genres(spark, data_dir))


def rarity_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    return mb.rarity_membership(_genres(spark, data_dir))


def genres_by_audience(spark: SparkSession, data_dir: str, k_prime: int = 3, penalty: float = 1.0) -> DataFrame:
    """Genre weights of every rated movie by who rated it, beside what its labels say."""
    return mb.audience_membership(valid_table(spark, data_dir), _genres(spark, data_dir), k_prime, penalty)


def standin_membership(movies: DataFrame, k_prime: int = 3, penalty: float = 1.0) -> DataFrame:
    """Soft membership of every movie to the stand-in centroids (the smallest ids' vectors)."""
    vectors = movies.select("movie_id", fx.standin_vector("movie_id").alias("vector"))
    first = vectors.orderBy("movie_id").limit(STANDIN_CENTROIDS).collect()
    return mb.soft_membership(vectors, [list(r["vector"]) for r in first], k_prime, penalty)


def soft_membership(spark: SparkSession, data_dir: str, k_prime: int = 3,
                    penalty: float = 1.0) -> DataFrame:
    return standin_membership(read_movies(spark, data_dir), k_prime, penalty)


def training_clusters(spark: SparkSession, data_dir: str, fit_all: bool = False) -> DataFrame:
    return mb.training_clusters(standin_membership(read_movies(spark, data_dir)), fit_all)


def cluster_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return mb.cluster_ranks(_genres(spark, data_dir), valid(spark, data_dir))


def _genre_train(spark: SparkSession, data_dir: str):
    train, test = train_test(holdout(spark, data_dir))
    clusters = _genres(spark, data_dir)
    tc = train.select(*COLS).join(clusters, "movie_id").select("cluster", *COLS)
    return train.select(*COLS), test.select(*COLS), clusters, tc


def cluster_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, _, tc = _genre_train(spark, data_dir)
    return fx.biases_as_rows(*fx.cluster_biases(tc))


def blend_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniform genre weights, one stand-in factor model per genre, blended."""
    train, test, clusters, tc = _genre_train(spark, data_dir)
    model = fx.standin_model(tc, cluster_numbers(clusters))
    return fx.blend(test, mb.uniform_membership(clusters), model, train)


def blend_main_bias_predict(spark: SparkSession, data_dir: str, k_prime: int = 3,
                            penalty: float = 1.0) -> DataFrame:
    """Soft stand-in membership; clusters train on their main movies; main-bias blend."""
    train, test = train_test(holdout(spark, data_dir))
    train, test = train.select(*COLS), test.select(*COLS)
    membership = standin_membership(read_movies(spark, data_dir), k_prime, penalty)
    where = mb.training_clusters(membership, fit_all=False)
    tc = train.join(where, "movie_id").select("cluster", *COLS)
    model = fx.standin_model(tc)
    return fx.blend(test, membership, model, train, main_bias=True)
