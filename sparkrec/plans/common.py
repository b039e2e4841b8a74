"""Inputs shared by the named jobs: valid ratings and the holdouts over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrec.operators.ratings import fraction_holdout, latest_holdout, valid_ratings
from sparkrec.session import materialize, parts_for
from sparkrec.sources.tables import read_ratings


def _dealt(spark: SparkSession, data_dir: str, with_time: bool) -> tuple[DataFrame, int]:
    raw = read_ratings(spark, data_dir)
    parts = parts_for(spark, raw.count())
    return valid_ratings(raw, with_time, parts), parts


def valid(spark: SparkSession, data_dir: str, with_time: bool = False) -> DataFrame:
    """R: the valid ratings of the log, one latest row per (user_id, movie_id)."""
    return _dealt(spark, data_dir, with_time)[0]


def valid_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """R written once to the shared folder by user, for jobs that read it several times."""
    r, parts = _dealt(spark, data_dir, False)
    return materialize(r, "valid_ratings", "user_id", parts)


def holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """R with ``split``: each user's latest rating is test (users with >= 2 ratings).

    The split is written once to the shared folder by user: every job on it reads the
    train and test sides several times.
    """
    r, parts = _dealt(spark, data_dir, True)
    return materialize(latest_holdout(r).drop("rated_at"), "holdout", "user_id", parts)


def holdout20(spark: SparkSession, data_dir: str) -> DataFrame:
    """R with ``split``: each user's latest fifth is test, written once to the shared folder by user."""
    r, parts = _dealt(spark, data_dir, True)
    return materialize(fraction_holdout(r).drop("rated_at"), "holdout20", "user_id", parts)
