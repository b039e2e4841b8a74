"""Schemas, readers and writers of the rating service's tables.

Every reader declares its schema, so no job depends on inference and the
parquet scan reads only the columns a plan needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
])

MOVIES_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

GENRE_ROWS_SCHEMA = T.StructType([
    T.StructField("row_index", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genre", T.StringType()),
])

# The small development rating table: three columns, no time.
SMALL_RATINGS_SCHEMA = T.StructType(RATINGS_SCHEMA.fields[:3])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rating log (``user_id, movie_id, rating, rated_at``)."""
    return spark.read.schema(RATINGS_SCHEMA).parquet(table_path(data_dir, "ratings"))


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movie catalog (``movie_id, title, genres``)."""
    return spark.read.schema(MOVIES_SCHEMA).parquet(table_path(data_dir, "movies"))


def read_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported genre table, one row per movie and genre."""
    return spark.read.schema(GENRE_ROWS_SCHEMA).parquet(table_path(data_dir, "genre_rows"))


def _csv_header(spark: SparkSession, path: str) -> list[str]:
    first = spark.read.text(path).limit(1).collect()
    if not first:
        raise ValueError(f"{path}: empty file, no header")
    return [h.strip().strip('"') for h in first[0][0].split(",")]


def load_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed rating CSV of three or four columns, named by position.

    The first three columns are user, movie and rating; a fourth (a time) is
    dropped.  Any other width is an error, as is a file whose header lacks
    the three rating columns.
    """
    header = _csv_header(spark, path)
    if len(header) not in (3, 4):
        raise ValueError(f"{path}: expected 3 or 4 columns, found {len(header)}")
    fields = [T.StructField(f"_c{i}", T.StringType()) for i in range(len(header))]
    raw = spark.read.csv(path, header=True, schema=T.StructType(fields), escape='"')
    return raw.select(
        F.col("_c0").cast("long").alias("user_id"),
        F.col("_c1").cast("long").alias("movie_id"),
        F.col("_c2").cast("double").alias("rating"),
    )


def load_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog CSV by column name, quoting titles, ignoring a saved index column."""
    raw = spark.read.csv(path, header=True, escape='"', multiLine=True)
    cols = {c.lower(): c for c in raw.columns}
    movie = cols.get("movie_id") or cols.get("movieid")
    if movie is None or "title" not in cols:
        raise ValueError(f"{path}: catalog needs movie id and title columns")
    out = [F.col(movie).cast("long").alias("movie_id"), F.col(cols["title"]).alias("title")]
    for name in ("genres", "genre"):
        if name in cols:
            out.append(F.col(cols[name]).alias(name))
    return raw.select(*out)


def write_csv(df: DataFrame, path: str) -> str:
    """Write a DataFrame as headed CSV, quoting strings that need it and keeping their spaces."""
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))
    return path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a DataFrame as a parquet table."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path
