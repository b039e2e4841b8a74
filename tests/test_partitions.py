"""Ratings lie by user, in as many partitions as their number asks for."""

import re

import pytest
from pyspark.sql import functions as F

from sparkrec import session
from sparkrec.operators import metrics, ranking, ratings
from sparkrec.operators.baseline import fit_baseline
from sparkrec.plans import common


@pytest.fixture
def folder(spark, tmp_path, monkeypatch):
    """4,000 ratings by 400 users, where a partition holds 100."""
    monkeypatch.setattr(session, "FEWEST_ROWS", 10)
    monkeypatch.setattr(session, "MOST_ROWS", 100)
    log = spark.range(4000).select((F.col("id") % 400).alias("user_id"), (F.col("id") % 399).alias("movie_id"),
                                   (F.col("id") % 10 / 2 + 0.5).alias("rating"),
                                   F.timestamp_seconds(F.col("id")).alias("rated_at"))
    log.write.parquet(f"{tmp_path}/ratings.parquet")
    return str(tmp_path)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_partitions_follow_the_number_of_ratings(spark, folder):
    r = common.valid(spark, folder)
    assert r.rdd.getNumPartitions() == 40
    assert r.count() == 4000


def test_written_ratings_need_no_shuffle_by_user(spark, folder):
    before = len(spark.catalog.listTables())
    held = common.holdout20(spark, folder)
    ranked = metrics.true_ranking(held)
    assert "Exchange" not in _plan(ranked)
    assert ranked.where("true_rank = 1").count() == 400
    assert len(spark.catalog.listTables()) == before


def test_only_predictions_travel_for_the_ranking_measures(spark, folder):
    held = common.holdout20(spark, folder)
    train, test = ratings.train_test(held)
    preds = fit_baseline(train).predict(test)
    assert "Exchange hashpartitioning(user_id" not in _plan(metrics.user_dcg(held, preds))
    assert "Exchange hashpartitioning(user_id" not in _plan(metrics.kendall_tau(preds))
    assert metrics.dcg(held, preds).first()["n_users"] == 400


def test_groups_have_few_buckets(spark):
    """One group of 5,000 rows: its histogram is much shorter, and the quota is exact."""
    rows = spark.range(5000).select(F.lit(1).alias("g"), "id")
    flagged = ranking.flag_first(rows, ["g"], F.xxhash64("id"), lambda n: F.floor(n / 3), [F.col("id")],
                                 hashed=True, parts=3)
    first = {x["id"] for x in rows.orderBy(F.xxhash64("id"), "id").limit(1666).collect()}
    assert {x["id"] for x in flagged.where("selected").collect()} == first
    buckets = ranking._prepare_hashed(rows, ["g"], F.xxhash64("id"), 3).select(ranking._B).distinct().count()
    assert buckets <= 64
