"""Exact ranking inside groups without sending a whole group to one task.

A plain ``row_number().over(Window.partitionBy(g).orderBy(k))`` sorts every
group inside a single task.  One movie of the rating log holds about a tenth
of all rows, and a global order (no group) would put the whole table in one
task.  The operators here give the same exact positions in three steps:

1. Per group: count, min and max of the order key (a partial aggregate).
2. Each row gets a bucket: its key's position in ``[min, max]`` cut into
   ``ceil(n / target)`` equal ranges, so a hot group spreads over many
   buckets while a small group keeps one.  A bucket histogram and its running
   sum (a window over the small histogram) give every bucket's offset.
3. Rows are numbered inside ``(group, bucket)`` and shifted by the offset.

With a quota (``rank <= quota``), rows of buckets wholly inside or outside
the quota are decided by their bucket's offsets.

A hashed key is spread evenly already: its leading bits are the bucket, so
step 1 is left out, one histogram gives sizes and offsets, and rows meet on
``(group, bucket)`` only, never on the group.  Groups have fewer buckets each
than a whole table, or the histogram would be as long as the rows.

Top-k with a small constant k does not need this: ``top_k`` uses
``row_number`` under a filter, which Spark plans as a partial group limit
before the shuffle, so no task receives more than k rows per group and map
task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows a bucket aims to hold, and the most buckets a single group may use.
TARGET_BUCKET_ROWS = 1 << 17
MAX_BUCKETS = 1 << 20
# Leading bits of a hashed key that name its bucket.
HASH_BUCKET_BITS = 16
GROUP_BUCKET_BITS = 6

_N, _KMIN, _KMAX, _B, _C, _CUM, _BEFORE, _K, _Q = (
    "_rk_n", "_rk_kmin", "_rk_kmax", "_rk_b", "_rk_c", "_rk_cum", "_rk_before", "_rk_key", "_rk_q")


def _stats(df: DataFrame, by: Sequence[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias(_N), F.min(_K).alias(_KMIN), F.max(_K).alias(_KMAX)]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def _with_stats(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Attach group count, key min and key max to each row."""
    stats = _stats(df, by)
    if by:
        # Adaptive execution broadcasts the per-group table when it is small
        # and splits the hot group's partition when it is not.
        return df.join(stats, list(by))
    row = stats.first()
    return (df.withColumn(_N, F.lit(row[_N]).cast("long"))
              .withColumn(_KMIN, F.lit(row[_KMIN]))
              .withColumn(_KMAX, F.lit(row[_KMAX])))


def _bucket(target_rows: int) -> Column:
    nb = F.greatest(F.lit(1), F.least(F.lit(MAX_BUCKETS),
                                      F.ceil(F.col(_N) / float(target_rows)))).cast("long")
    span = F.col(_KMAX).cast("double") - F.col(_KMIN).cast("double")
    pos = F.floor((F.col(_K).cast("double") - F.col(_KMIN).cast("double")) / span * nb)
    return (F.when(F.col(_K).isNull(), nb)
             .when((span <= 0) | span.isNull(), F.lit(0).cast("long"))
             .otherwise(F.least(nb - 1, pos.cast("long"))))


def _with_offsets(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    keys = list(by) + [_B]
    hist = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(_C))
    w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy(_B).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    hist = (hist.withColumn(_CUM, F.sum(_C).over(w))
                .withColumn(_BEFORE, F.col(_CUM) - F.col(_C)))
    return rows.join(hist, keys)


def _prepare(df: DataFrame, by: Sequence[str], key: Column, target_rows: int) -> DataFrame:
    rows = _with_stats(df.withColumn(_K, key), by)
    rows = rows.withColumn(_B, _bucket(target_rows))
    return _with_offsets(rows, by)


def _prepare_hashed(df: DataFrame, by: Sequence[str], key: Column, parts: int | None) -> DataFrame:
    bucket = F.shiftright(key, 64 - (GROUP_BUCKET_BITS if by else HASH_BUCKET_BITS))
    keys = list(by) + [_B]
    group = Window.partitionBy(*by)
    upto = group.orderBy(_B).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = df.groupBy(*by, bucket.alias(_B)).agg(F.count(F.lit(1)).alias(_C))
    hist = hist.withColumns({_CUM: F.sum(_C).over(upto), _N: F.sum(_C).over(group)})
    # The hash is worked out again where rows arrive: it would take as much room as the rest of them.
    rows = (df.repartition(parts, *by, bucket) if parts else df).withColumns({_K: key, _B: bucket})
    return rows.join(hist.withColumn(_BEFORE, F.col(_CUM) - F.col(_C)), keys)


def _order(tiebreak: Sequence[Column]) -> list[Column]:
    return [F.col(_K).asc_nulls_last()] + list(tiebreak)


def rank_within(df: DataFrame, by: Sequence[str], key: Column,
                tiebreak: Sequence[Column] = (), rank_col: str = "rank",
                target_rows: int = TARGET_BUCKET_ROWS) -> DataFrame:
    """Add the exact 1-based position of each row inside its group.

    Rows are ordered by ``key`` ascending (nulls last), then by ``tiebreak``.
    The caller makes the order total (for example by ending ``tiebreak`` with
    the row's unique key); negate a numeric key for a descending order.
    """
    cols = df.columns
    rows = _prepare(df, by, key, target_rows)
    w = Window.partitionBy(*(list(by) + [_B])).orderBy(*_order(tiebreak))
    out = rows.withColumn(rank_col, (F.col(_BEFORE) + F.row_number().over(w)).cast("long"))
    return out.select(*cols, rank_col)


def flag_first(df: DataFrame, by: Sequence[str], key: Column,
               quota: Callable[[Column], Column], tiebreak: Sequence[Column] = (),
               flag_col: str = "selected", with_group_size: str | None = None,
               target_rows: int = TARGET_BUCKET_ROWS, hashed: bool = False,
               parts: int | None = None) -> DataFrame:
    """Flag the first ``quota(n)`` rows of each group (n = the group's size).

    The order is as in ``rank_within``.  ``quota`` maps the group-size column
    to the number of rows to select.  A bucket that lies wholly before or
    after the quota is decided by its offsets; the row number inside the
    bucket only matters for the one bucket that straddles it.  The input is
    read once, so chained selections keep a linear plan.
    ``with_group_size`` keeps n as a column.  ``hashed`` says that ``key`` is a
    64-bit hash; its rows may be dealt over a number of ``parts``.
    """
    cols = df.columns
    rows = _prepare_hashed(df, by, key, parts) if hashed else _prepare(df, by, key, target_rows)
    rows = rows.withColumn(_Q, quota(F.col(_N)))
    w = Window.partitionBy(*(list(by) + [_B])).orderBy(*_order(tiebreak))
    flag = (F.when(F.col(_CUM) <= F.col(_Q), F.lit(True))
             .when(F.col(_BEFORE) >= F.col(_Q), F.lit(False))
             .otherwise((F.col(_BEFORE) + F.row_number().over(w)) <= F.col(_Q)))
    keep = cols + [flag.alias(flag_col)] + (
        [F.col(_N).alias(with_group_size)] if with_group_size else [])
    return rows.select(*keep)


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group by ``order``, with their 1-based rank.

    ``row_number`` under ``rank <= k`` is planned with a partial group limit
    before the shuffle, so this is safe for hot groups when k is small.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .filter(F.col(rank_col) <= k)
              .withColumn(rank_col, F.col(rank_col).cast("int")))
