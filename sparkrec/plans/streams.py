"""Streaming jobs: the rating log read as a stream into the clean table and movie activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrec.session import output_dir
from sparkrec.streaming import ingest as st


def stream_ingest_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the log into a fresh table folder and return the clean table."""
    base = out_dir or output_dir(spark, "stream_ingest")
    tables = st.run_ingest(spark, st.source_path(spark, data_dir), base, max_files_per_trigger)
    return st.clean_table(spark, tables)


def stream_movie_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the log and return each movie's running count and mean of current ratings."""
    base = out_dir or output_dir(spark, "stream_activity")
    tables = st.run_ingest(spark, st.source_path(spark, data_dir), base, max_files_per_trigger)
    return st.movie_activity(spark, tables)
