"""Batch ingest of the raw rating log into the clean rating table.

Invalid rows go to a quarantine table with a reason; valid rows collapse to
one latest rating per (user_id, movie_id).  Both tables are written, and the
job reports how many rows it read, quarantined and kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.operators.ratings import invalid_reason, valid_ratings
from sparkrec.sources.tables import write_table


@dataclass(frozen=True)
class IngestReport:
    clean_path: str
    quarantine_path: str
    n_read: int
    n_quarantined: int
    n_kept: int


def ingest_ratings(spark: SparkSession, raw: DataFrame, clean_path: str,
                   quarantine_path: str) -> IngestReport:
    """Quarantine invalid rows, collapse repeats and re-ratings, write both tables.

    Counts come from the written tables and one aggregate over the raw log, so
    the log is never held by the driver.
    """
    tagged = raw.withColumn("reason", invalid_reason())
    write_table(tagged.filter(F.col("reason").isNotNull()), quarantine_path)
    clean = valid_ratings(raw)
    write_table(clean, clean_path)
    n_read = raw.count()
    n_bad = spark.read.parquet(quarantine_path).count()
    n_kept = spark.read.parquet(clean_path).count()
    return IngestReport(clean_path, quarantine_path, n_read, n_bad, n_kept)
