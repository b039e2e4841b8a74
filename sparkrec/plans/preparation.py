"""Jobs that filter, sample, encode and normalize the valid ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.operators import encoding as enc
from sparkrec.operators import sampling as smp
from sparkrec.operators.catalog import genre_clusters
from sparkrec.plans.common import valid
from sparkrec.session import materialize, output_dir
from sparkrec.sources.tables import read_genre_rows, table_path, write_csv


def activity_threshold(spark: SparkSession, data_dir: str, element: str = "user_id",
                       n: int = 100000) -> DataFrame:
    return smp.activity_threshold(valid(spark, data_dir), element, n)


def filter_most_active(spark: SparkSession, data_dir: str, element: str = "user_id",
                       n: int = 100000) -> DataFrame:
    return smp.filter_most_active(valid(spark, data_dir), element, n).select(*smp.COLS)


def reduce_ratings(spark: SparkSession, data_dir: str, n_items: int = 1600,
                   n_users: int = 100000) -> DataFrame:
    out = materialize(smp.reduce_ratings(valid(spark, data_dir), n_items, n_users), "reduced_ratings")
    row = out.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("u"),
                  F.countDistinct("movie_id").alias("m")).first()
    print(f"reduce_ratings: {row['n']} ratings, {row['u']} users and {row['m']} movies remain")
    return out


def separate_rare(spark: SparkSession, data_dir: str, element: str = "movie_id",
                  min_ratings: int = 1) -> DataFrame:
    return smp.separate_rare(valid(spark, data_dir), element, min_ratings)


def sample_entities(spark: SparkSession, data_dir: str, element: str = "user_id",
                    size: int = 10000, seed: int = 0) -> DataFrame:
    return smp.sample_entities(valid(spark, data_dir), element, size, seed).select(*smp.COLS)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 1100000, seed: int = 0) -> DataFrame:
    return smp.sample_rows(valid(spark, data_dir), n, seed).select(*smp.COLS)


def sampled_dataset(spark: SparkSession, data_dir: str, min_user_ratings: int = 3,
                    n: int = 1100000, seed: int = 0) -> DataFrame:
    return smp.sampled_dataset(valid(spark, data_dir), min_user_ratings, n, seed)


def prepare_small_ratings(spark: SparkSession, data_dir: str, n_movies: int = 1600,
                          n_active: int = 100000, n_users: int = 10000, seed: int = 0,
                          out_path: str | None = None) -> DataFrame:
    """Write the development set as headed CSV (ratings_small) and return it."""
    found = spark.read.parquet(table_path(data_dir, "ratings")).columns
    missing = {"user_id", "movie_id", "rating"} - set(found)
    if missing:
        raise ValueError(f"rating input lacks columns {sorted(missing)}")
    small = smp.small_dataset(valid(spark, data_dir), n_movies, n_active, n_users, seed)
    path = out_path or f"{output_dir(spark, 'prepare_small')}/ratings_small"
    write_csv(small, path)
    out = spark.read.csv(path, header=True, schema="user_id long, movie_id long, rating double")
    row = out.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("u"),
                  F.countDistinct("movie_id").alias("m")).first()
    print(f"prepare_small_ratings: {row['n']} rows, {row['u']} users and {row['m']} movies "
          f"written to {path}")
    return out


def encode_ids(spark: SparkSession, data_dir: str, base: int = 0) -> DataFrame:
    return enc.encode_ids(valid(spark, data_dir), base)


def id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return enc.id_map(valid(spark, data_dir))


def cluster_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return enc.cluster_ratings(valid(spark, data_dir), genre_clusters(read_genre_rows(spark, data_dir)))


def item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return enc.item_vectors(valid(spark, data_dir))


def item_vectors_chunked(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    return enc.item_vectors_chunked(valid(spark, data_dir), size)


def center_ratings(spark: SparkSession, data_dir: str, element: str = "user_id") -> DataFrame:
    return enc.center_ratings(valid(spark, data_dir), element)


def standardize_ratings(spark: SparkSession, data_dir: str, element: str = "user_id") -> DataFrame:
    return enc.standardize_ratings(valid(spark, data_dir), element)
