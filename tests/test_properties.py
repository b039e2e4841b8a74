"""Laws of the jobs whose rows are random or learned, on the small and odd tables."""

import math
import os
import shutil

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from sparkrec.operators.ratings import invalid_reason
from sparkrec.operators.sampling import sample_entities, sample_rows
from sparkrec.plans import learned, preparation, reference_sql, splits
from sparkrec.plans.common import valid
from sparkrec.streaming import ingest as st
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

FOLDERS = ["sf0.001", "odd"]


def _pairs(df):
    return {(r["user_id"], r["movie_id"]) for r in df.select("user_id", "movie_id").collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_split_small_laws(spark, folder):
    s = splits.split_small(spark, data_dir(folder), seed=1)
    r = valid(spark, data_dir(folder))
    assert s.count() == r.count() and _pairs(s) == _pairs(r)
    train = s.filter("split = 'train'")
    test = s.filter("split = 'test'")
    assert test.join(train.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert test.join(train.select("movie_id").distinct(), "movie_id", "left_anti").count() == 0


def test_split_sampled_laws(spark):
    d = data_dir("sf0.01")
    r = valid(spark, d)
    s = splits.split_sampled(spark, d, seed=2)
    assert s.count() == r.count() and _pairs(s) == _pairs(r)
    ones = (s.filter("split = 'test'").groupBy("movie_id").count().filter("count = 1").count())
    assert ones == 0


def test_split_full_fails_when_share_reaches_one(spark):
    # Raters here keep few test rows: six per remaining test user exceed the test side.
    with pytest.raises(ValueError, match="return fraction"):
        splits.split_full(spark, data_dir("sf0.001"), seed=2, multiplier=6.0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_split_full_laws(spark, folder):
    r = valid(spark, data_dir(folder))
    f = splits.split_full(spark, data_dir(folder), seed=2, multiplier=2.0)
    assert f.count() == r.count() and _pairs(f) == _pairs(r)
    singles = r.groupBy("movie_id").count().filter("count = 1").select("movie_id")
    assert f.join(singles, "movie_id").filter("split = 'test'").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_exact_draws(spark, folder):
    r = valid(spark, data_dir(folder))
    n = r.count()
    assert sample_rows(r, 100, seed=1).count() == min(100, n)
    assert sample_rows(r, n + 10, seed=1).count() == n
    users = r.select("user_id").distinct().count()
    drawn = sample_entities(r, "user_id", 25, seed=1)
    assert drawn.select("user_id").distinct().count() == min(25, users)
    assert drawn.join(r, ["user_id", "movie_id"], "left_anti").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_sampled_dataset_laws(spark, folder):
    r = valid(spark, data_dir(folder))
    s = preparation.sampled_dataset(spark, data_dir(folder), 3, 500, seed=1)
    per = s.groupBy("user_id").count()
    assert per.filter("count < 2").count() == 0
    before = r.groupBy("user_id").count().filter("count <= 3").select("user_id")
    assert s.join(before, "user_id").count() == 0


def test_prepare_small_ratings_laws(spark, tmp_path):
    d = data_dir("sf0.001")
    out = preparation.prepare_small_ratings(spark, d, n_movies=40, n_active=30, n_users=20, seed=1,
                                            out_path=str(tmp_path / "small"))
    r = valid(spark, d)
    assert out.join(r, ["user_id", "movie_id", "rating"], "left_anti").count() == 0
    assert out.select("movie_id").distinct().count() <= 40
    assert out.select("user_id").distinct().count() <= 20


def test_mf_fit_laws(spark):
    d = data_dir("sf0.001")
    rows = learned.mf_fit(spark, d, rank=4, epochs=5, reg=0.05, seed=1).collect()
    sides = {r["side"] for r in rows}
    assert sides == {"global", "user", "movie"}
    for r in rows:
        if r["side"] != "global":
            assert len(r["factors"]) == 4 and all(math.isfinite(x) for x in r["factors"])


def test_cooccurrence_laws(spark):
    d = data_dir("sf0.001")
    got = learned.cooccurrence_clusters(spark, d, seed=1)
    g = spark.read.parquet(os.path.join(d, "genre_rows.parquet"))
    sets = g.groupBy("movie_id").agg(F.array_sort(F.collect_set("genre")).alias("s"))
    joined = got.join(sets, "movie_id")
    assert got.count() == sets.count()
    per_set = joined.groupBy("s").agg(F.countDistinct("cluster").alias("c"))
    assert per_set.filter("c > 1").count() == 0
    assert got.select("cluster").distinct().count() <= g.select("genre").distinct().count()


def _fail(*_):
    raise RuntimeError("stopped before the commit")


def test_stream_ingest_in_batches_with_restarts(spark, tmp_path, monkeypatch):
    d = data_dir("odd")
    work = str(tmp_path)
    raw = spark.read.parquet(os.path.join(d, "ratings.parquet"))
    src = os.path.join(work, "src")
    parts = raw.randomSplit([1.0] * 4, seed=3)
    for i, p in enumerate(parts):
        p.coalesce(1).write.parquet(os.path.join(work, f"part{i}"))
    base = os.path.join(work, "tables")
    os.makedirs(src)
    # The files arrive in four steps; the stream stops and restarts after each.  In the second
    # step the batch first fails after its buckets are written, and the restart replays it.
    for i in range(4):
        for name in os.listdir(os.path.join(work, f"part{i}")):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(work, f"part{i}", name), os.path.join(src, f"{i}-{name}"))
        if i == 1:
            with monkeypatch.context() as m:
                m.setattr(F, "count_if", _fail)
                with pytest.raises(StreamingQueryException):
                    st.run_ingest(spark, src, base, max_files_per_trigger=1)
        st.run_ingest(spark, src, base, max_files_per_trigger=1)
    tables = st.StreamTables(base)
    # A batch that is delivered again after its commit changes nothing.
    st.upsert_batch(tables, raw, 0)
    assert_same(st.clean_table(spark, tables), duck(reference_sql.load("stream_ingest_ratings"), d))
    assert_same(st.movie_activity(spark, tables), duck(reference_sql.load("stream_movie_activity"), d))
    assert st.quarantined(spark, tables).count() == raw.where(invalid_reason().isNotNull()).count()


def test_stream_rewrites_only_touched_buckets(spark, tmp_path):
    # Ratings made up for the test.
    tables = st.StreamTables(str(tmp_path))
    schema = "user_id long, movie_id long, rating double, rated_at timestamp"
    many = spark.range(200).selectExpr("id AS user_id", "1L AS movie_id", "3.0D AS rating",
                                       "TIMESTAMP '2020-01-01' AS rated_at")
    st.upsert_batch(tables, many, 0, buckets=16)
    before = set(st.clean_table(spark, tables).inputFiles())
    st.upsert_batch(tables, many.where("user_id = 7").withColumn("rating", F.lit(5.0))
                    .withColumn("rated_at", F.expr("rated_at + INTERVAL 1 DAY")), 1, buckets=99)
    st.upsert_batch(tables, spark.createDataFrame([], schema), 2)
    clean = st.clean_table(spark, tables)
    assert len(before - set(clean.inputFiles())) == 1
    assert clean.count() == 200
    assert [r["user_id"] for r in clean.where("rating = 5").collect()] == [7]
