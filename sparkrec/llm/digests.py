"""Similarity digests of whole documents, after their most improbable byte windows.

Every window of a text gets an entropy; how rare that entropy is in the corpus ranks it.  The
windows that are the rarest among their neighbours are the text's features.  They are entered
into a chain of Bloom filters, and two digests are alike as far as their filters share more bits
than chance explains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sparkrec.llm.batches import parts

WINDOW = 32
NEIGHBOURS = 32
MIN_WINS = 8
FILTER_BITS = 1024
FILTER_FEATURES = 96
HASHES = 4
LEVELS = 1 << 10
BLOCK_BYTES = 1 << 20

_SUMS = np.arange(WINDOW + 1)
_SUMS = np.round(_SUMS * np.log2(np.maximum(_SUMS, 1)) * 4096).astype(np.int64)
_STEP = np.diff(_SUMS)
_HIGHEST = WINDOW * np.log2(WINDOW) * 4096


def window_entropy(data: np.ndarray) -> np.ndarray:
    """Entropy level, 0 to LEVELS - 1, of each window of ``WINDOW`` bytes.

    With c equal bytes in a window, the sum of c log c over its distinct bytes gives the entropy.
    Moving on by a byte changes that sum only by the byte that leaves and the one that enters,
    so it suffices to count, for each byte, its equals among those just before and after it.
    """
    n = len(data) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = data[lag:] == data[:-lag]
        before[lag:] += same
        after[:-lag] += same
    sums = np.empty(n, np.int64)
    first = np.bincount(data[:WINDOW], minlength=256)
    sums[0] = _SUMS[first].sum()
    sums[1:] = _STEP[before[WINDOW:]] - _STEP[after[:n - 1]]
    return ((1 - np.cumsum(sums) / _HIGHEST) * (LEVELS - 1)).astype(np.int64)


def _blocks(data: np.ndarray, margin: int) -> Iterator[tuple[int, np.ndarray]]:
    """Overlapping blocks of a text, so that memory does not follow its length."""
    for start in range(0, max(1, len(data) - margin), BLOCK_BYTES):
        yield start, data[start:start + BLOCK_BYTES + margin]


def entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy level by its frequency over all windows of ``text``, rarest first.

    Windows of less than a third of the highest entropy are runs and rulers; they rank last.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(LEVELS, np.int64)
        for part in parts(batches, column=0):
            for text in part.column(0).to_pylist():
                data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
                for _, block in _blocks(data, WINDOW - 1):
                    totals += np.bincount(window_entropy(block), minlength=LEVELS)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], names=["level", "n"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, "level long, n long") \
        .groupBy("level").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(LEVELS, np.int64)
    for r in rows:
        totals[r.level] = r.n
    totals[:LEVELS // 3] += totals.sum() + 1
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.lexsort((np.arange(LEVELS), totals))] = np.arange(LEVELS)
    return ranks


def _features(data: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Hashes of the windows that are the rarest in at least ``MIN_WINS`` neighbourhoods.

    A text too short for a neighbourhood is one feature as a whole.
    """
    found = []
    span = WINDOW + NEIGHBOURS - 1
    if len(data) < span:
        padded = np.zeros(64, np.uint8)
        padded[:len(data)] = data
        return _hash(padded[None, :]) if len(data) else np.zeros(0, np.uint64)
    for _, block in _blocks(data, 2 * span):
        rank = ranks[window_entropy(block)]
        best = (rank << 32) + np.arange(len(rank))
        width = 1
        while width < NEIGHBOURS:
            best = np.minimum(best[:-width], best[width:])
            width *= 2
        wins = np.bincount(best & 0xFFFFFFFF)
        chosen = np.flatnonzero(wins >= MIN_WINS)
        if not len(chosen):
            chosen = wins.argmax(keepdims=True)
        found.append(_hash(np.lib.stride_tricks.sliding_window_view(block, WINDOW)[chosen]))
    return np.concatenate(found)


def _hash(windows: np.ndarray) -> np.ndarray:
    """64-bit hash of each row of bytes."""
    words = np.ascontiguousarray(windows).view("<u8")
    mixed = np.full(len(words), 0x9E3779B97F4A7C15, np.uint64)
    for k in range(words.shape[1]):
        mixed = (mixed ^ words[:, k]) * np.uint64(0xFF51AFD7ED558CCD)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def digest(text: bytes, ranks: np.ndarray) -> np.ndarray:
    """Chained Bloom filters of a text, a row of bytes for each.

    A feature that the text repeats is entered once, where it first stands.  A filter that holds
    ``FILTER_FEATURES`` features is full, and the next one begins.  An empty text has one empty
    filter.
    """
    found = _features(np.frombuffer(text, np.uint8), ranks)
    found = found[np.sort(np.unique(found, return_index=True)[1])]
    filters = np.zeros((max(1, -(-len(found) // FILTER_FEATURES)), FILTER_BITS), np.uint8)
    which = np.arange(len(found)) // FILTER_FEATURES
    for k in range(HASHES):
        filters[which, (found >> np.uint64(k * 16)) % np.uint64(FILTER_BITS)] = 1
    return np.packbits(filters, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How alike two digests are, 0 to 1.

    Each filter of the shorter digest is held against all of the longer one; the best share of
    common bits, less what chance gives, counts.  Equal digests are 1.
    """
    if a.shape == b.shape and (a == b).all():
        return 1.0
    if len(a) > len(b):
        a, b = b, a
    size_b = np.bitwise_count(b).sum(axis=1, dtype=np.int64)
    total = 0.0
    for row in a:
        size = int(np.bitwise_count(row).sum())
        common = np.bitwise_count(row & b).sum(axis=1, dtype=np.int64)
        chance = size * size_b / FILTER_BITS
        most = np.minimum(size, size_b)
        total += float(np.max(np.clip((common - chance) / np.maximum(most - chance, 1), 0, 1)))
    return total / len(a)


def digest_texts(docs: DataFrame, ranks: np.ndarray, texts: dict[str, str]) -> DataFrame:
    """``docs`` with a binary digest column for each text column named in ``texts``.

    The text columns themselves are left out, all others stay.  A null text counts as empty.
    Equal texts have equal digests; repeated rows each give a row.
    """
    others = [f for f in docs.schema.fields if f.name not in texts]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others]
                       + [f"`{name}` binary" for name in texts.values()])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, column=len(others), limit=1 << 20):
            columns = part.columns[:len(others)]
            for column in part.columns[len(others):]:
                found = [digest((t or "").encode("utf-8", "surrogatepass"), ranks).tobytes()
                         for t in column.to_pylist()]
                columns.append(pa.array(found, pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in others] + [*texts.values()])

    return docs.select(*[f.name for f in others], *[F.col(t).cast("string") for t in texts]) \
        .mapInArrow(add, schema)


@F.pandas_udf(DoubleType())
def digest_likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Likeness of two digest columns, 0 to 1; null where either is null."""
    def one(x, y):
        if x is None or y is None:
            return None
        width = FILTER_BITS // 8
        return likeness(np.frombuffer(x, np.uint8).reshape(-1, width),
                        np.frombuffer(y, np.uint8).reshape(-1, width))

    return pd.Series(map(one, a, b), dtype=float)
