"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Rows in a partition: fewer are not worth a task, more take too much of its memory.
FEWEST_ROWS = 50_000
MOST_ROWS = 2_000_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "sparkrec") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution is on so that joins against small per-entity tables
    become broadcast joins at run time and skewed partitions (one movie can
    hold a tenth of all ratings) are split.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder named by ``spark.checkpoint.dir`` (or set on the context) is
    used as is.  Only a local session without one gets a fresh folder of its
    own; a cluster session without one is an error, since a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sparkrec-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's written table, under the shared checkpoint folder."""
    import uuid

    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tables/{name}-{uuid.uuid4().hex[:12]}"


def parts_for(spark: SparkSession, rows: int) -> int:
    """Partitions for so many rows: their number follows the rows, so what one task holds does not."""
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(usual, -(-rows // FEWEST_ROWS)), -(-rows // MOST_ROWS))


def materialize(df, name: str, by: str | None = None, parts: int = 1):
    """Write ``df`` as a parquet table in the shared checkpoint folder and read it back.

    Used where a plan reads the same intermediate several times: it is
    computed once, the lineage is cut (a lost executor re-reads the table
    instead of recomputing it), and later scans stay columnar and pruned.

    ``by`` names a column by which ``df`` is dealt over ``parts`` partitions.  The table keeps them as
    buckets, so later groupings and joins by that column need no shuffle of it.
    """
    spark = df.sparkSession
    path = output_dir(spark, name)
    if by is None:
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)
    # Only a catalog entry can say how files are bucketed.  The plan keeps that when the entry is gone.
    table = path.rsplit("/", 1)[1].replace("-", "_")
    df.write.format("parquet").bucketBy(parts, by).option("path", path).saveAsTable(table)
    kept = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return kept
