"""Structured Streaming ingest of the rating log into the clean rating table.

The clean table is cut into buckets by a hash of (user_id, movie_id).  Each
micro-batch, in ``foreachBatch``:

1. writes invalid rows with a reason to a quarantine folder;
2. reads the buckets that its valid rows fall into, keeps the latest rating
   per (user_id, movie_id) (latest time, then higher rating) of old and new
   rows together, and writes those buckets anew: a late or repeated row never
   overwrites a newer one, and buckets without new rows are left alone;
3. writes the per-movie change of count and rating sum (a new pair adds one
   rating, a re-rating only changes the sum);
4. commits: one small file in ``versions`` names the new folders.

Every batch writes to folders of its own and readers follow ``versions``, so a
batch that fails before its commit leaves nothing visible, and one that is
replayed after its commit does nothing.  Folders that a later version has
replaced stay on disk for readers that still use them.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.functions.expressions import MISSING_TIME_MICROS, is_valid_rating, time_key
from sparkrec.operators.ratings import invalid_reason
from sparkrec.sources.tables import RATINGS_SCHEMA

PAIR = ["user_id", "movie_id"]
BUCKETS = 64
VERSION_SCHEMA = "batch long, part string, bucket int, buckets int, folder string"
PART_SCHEMAS = {
    "clean": "user_id long, movie_id long, latest long",
    "movie_deltas": "movie_id long, d_n long, d_sum double",
    "quarantine": "user_id long, movie_id long, rating double, rated_at timestamp, reason string",
}


@dataclass(frozen=True)
class StreamTables:
    """Folders of one ingest: its checkpoint, its data and the versions that name the valid data."""

    base: str

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/_checkpoint"

    @property
    def versions(self) -> str:
        return f"{self.base}/versions"


def _pack(rating: Column, ts: Column) -> Column:
    # Time in micro-seconds shifted left by 4 bits, twice the rating below:
    # the larger long is the later rating, the higher one at equal times.
    return F.shiftleft(time_key(ts), 4) + (rating * 2).cast("long")


def _rating(packed: str) -> Column:
    return F.col(packed).bitwiseAND(F.lit(15)).cast("double") / 2.0


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _versions(spark: SparkSession, tables: StreamTables) -> DataFrame:
    if not _exists(spark, tables.versions):
        return spark.createDataFrame([], VERSION_SCHEMA)
    return spark.read.schema(VERSION_SCHEMA).parquet(tables.versions)


def _read_folders(spark: SparkSession, part: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], PART_SCHEMAS[part])
    return spark.read.schema(PART_SCHEMAS[part]).parquet(*folders)


def _bucket_folders(versions: DataFrame) -> dict[int, str]:
    """The folder that holds each bucket's latest version; at most one entry per bucket."""
    latest = versions.where("part = 'clean'").groupBy("bucket").agg(F.max_by("folder", "batch").alias("folder"))
    return {r["bucket"]: r["folder"] for r in latest.collect()}


def upsert_batch(tables: StreamTables, batch: DataFrame, batch_id: int, buckets: int = BUCKETS) -> None:
    """Apply one micro-batch of raw rows to the clean table, the deltas and the quarantine.

    ``buckets`` counts when the table is created; later batches keep its number.
    """
    spark = batch.sparkSession
    versions = _versions(spark, tables)
    state = versions.agg(F.max("buckets").alias("buckets"),
                         F.max(F.col("batch") == batch_id).alias("done")).first()
    if state["done"]:
        return
    buckets = state["buckets"] or buckets
    folder = f"{tables.base}/data/batch-{batch_id}-{uuid.uuid4().hex[:12]}"
    written = [(batch_id, "quarantine", None, buckets, f"{folder}/quarantine"),
               (batch_id, "movie_deltas", None, buckets, f"{folder}/movie_deltas")]

    batch = batch.persist()
    batch.withColumn("reason", invalid_reason()).where("reason IS NOT NULL").write.parquet(f"{folder}/quarantine")
    bucket = F.pmod(F.xxhash64(*PAIR), F.lit(buckets)).cast("int")
    fresh = batch.where(F.col("movie_id").isNotNull() & is_valid_rating("rating")) \
        .select(*PAIR, F.lit(None).cast("long").alias("old"), _pack(F.col("rating"), F.col("rated_at")).alias("new"))
    touched = [r[0] for r in fresh.select(bucket).distinct().collect()]
    current = _bucket_folders(versions)
    before = _read_folders(spark, "clean", [current[b] for b in touched if b in current]) \
        .select(*PAIR, F.col("latest").alias("old"), F.lit(None).cast("long").alias("new"))
    merged = before.unionByName(fresh).groupBy(*PAIR).agg(F.max("old").alias("old"), F.max("new").alias("new")) \
        .withColumn("latest", F.greatest("old", "new")).persist()

    # Rebalancing writes a small bucket as one file and cuts a large one into several.
    merged.select(*PAIR, "latest", bucket.alias("bucket")).hint("rebalance", F.col("bucket")) \
        .write.partitionBy("bucket").parquet(f"{folder}/clean")
    written += [(batch_id, "clean", b, buckets, f"{folder}/clean/bucket={b}") for b in touched]
    merged.where("old IS NULL OR new > old").groupBy("movie_id").agg(
        F.count_if(F.col("old").isNull()).alias("d_n"),
        F.sum(_rating("latest") - F.coalesce(_rating("old"), F.lit(0.0))).alias("d_sum")) \
        .write.parquet(f"{folder}/movie_deltas")
    merged.unpersist()
    batch.unpersist()
    spark.createDataFrame(written, VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(tables.versions)


def run_ingest(spark: SparkSession, source: str, base: str, max_files_per_trigger: int | None = None,
               buckets: int = BUCKETS) -> StreamTables:
    """Read ``source`` (parquet files of the rating log) as a stream until it is drained.

    Runs with an available-now trigger: every file present is processed, in
    as many micro-batches as the source splits it into, and the query stops.
    Running it again with the same ``base`` resumes from its checkpoint.
    More ``buckets`` make small batches rewrite less of a large table.
    """
    tables = StreamTables(base.rstrip("/"))
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(source)
    query = (stream.writeStream
                   .foreachBatch(lambda df, bid: upsert_batch(tables, df, bid, buckets))
                   .option("checkpointLocation", tables.checkpoint)
                   .trigger(availableNow=True)
                   .start())
    query.awaitTermination()
    return tables


def clean_table(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """The clean rating table: one row per (user_id, movie_id) with its latest valid rating."""
    folders = _bucket_folders(_versions(spark, tables))
    micros = F.shiftright("latest", 4)
    return _read_folders(spark, "clean", list(folders.values())).select(
        *PAIR, _rating("latest").alias("rating"),
        F.when(micros != MISSING_TIME_MICROS, F.timestamp_micros(micros)).alias("rated_at"))


def _committed(spark: SparkSession, tables: StreamTables, part: str) -> DataFrame:
    folders = _versions(spark, tables).where(F.col("part") == part).select("folder").collect()
    return _read_folders(spark, part, [r["folder"] for r in folders])


def quarantined(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """All rejected rows of the log so far, each with its reason."""
    return _committed(spark, tables, "quarantine")


def movie_activity(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Per movie: count and mean of its current valid ratings, summed from the deltas."""
    sums = _committed(spark, tables, "movie_deltas").groupBy("movie_id").agg(
        F.sum("d_n").alias("n_ratings"), F.sum("d_sum").alias("_s"))
    return sums.filter(F.col("n_ratings") > 0).select(
        "movie_id", "n_ratings", (F.col("_s") / F.col("n_ratings")).alias("mean_rating"))


def source_path(spark: SparkSession, data_dir: str, name: str = "ratings.parquet") -> str:
    """The stream source for a table: its folder, or a one-name glob when it is a single file.

    The file source watches folders; a glob naming the one file lets a
    single-file table be read as a stream too.
    """
    path = os.path.join(data_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    return os.path.join(data_dir, "{" + name + "}")
