"""Jobs that split the valid ratings into train and test, or into folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrec.operators import split as sp
from sparkrec.plans.common import holdout, valid, valid_table


def stratified_split(spark: SparkSession, data_dir: str, stratum: str | None = "movie_id",
                     test_fraction: float = 0.15, seed: int = 0) -> DataFrame:
    return sp.stratified_split(valid_table(spark, data_dir), stratum, test_fraction, seed)


def cold_entities(spark: SparkSession, data_dir: str, element: str = "movie_id") -> DataFrame:
    return sp.cold_entities(holdout(spark, data_dir), element)


def repair_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.repair_cold(holdout(spark, data_dir), "movie_id")


def split_small(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    return sp.split_small(valid_table(spark, data_dir), seed)


def split_sampled(spark: SparkSession, data_dir: str, seed: int = 0,
                  multiplier: float = 9.0) -> DataFrame:
    return sp.split_sampled(valid_table(spark, data_dir), seed, multiplier)


def split_full(spark: SparkSession, data_dir: str, seed: int = 0,
               multiplier: float = 2.0) -> DataFrame:
    return sp.split_full(valid_table(spark, data_dir), seed, multiplier)


def kfold_assign(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 0) -> DataFrame:
    return sp.kfold_assign(valid(spark, data_dir), k, seed)
