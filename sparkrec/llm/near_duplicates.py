"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints are linked if few of their 64 bits differ.  The bits form a ring of segments.
If two fingerprints differ in at most ``distance`` bits, some segment starts a chain in which
every first k segments together differ in at most ``k * distance / segments`` bits.  So the
first segments of that chain are equal, and one half of those with a budget of one bit is equal
too: only fingerprints that share such a key meet.  Those that break a later budget of that chain
are dropped before all their bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.batches import parts
from sparkrec.session import materialize

SEED = 42
SEGMENTS = 8


def simhash(text: str | None, words_per_shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    ASCII letters count as lower case.  Repeated shingles count each time.  A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(words_per_shingle)]
    shingles = map(b" ".join, zip(*runs)) if runs[-1] else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        block = hashes[i:i + 4096].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``row_id`` and ``fingerprint`` (64 bits as a long) of ``docs`` (``row_id``, ``text``)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            found = [simhash(t, words_per_shingle) for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.int64())],
                                             names=["row_id", "fingerprint"])

    return docs.select(F.col("row_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(sign, "row_id long, fingerprint long")


def _mask(start: int, places: Iterable[int], segments: int) -> int:
    """The bits of a chain's segments at ``places``, as a signed integer."""
    width = 64 // segments
    mask = sum(((1 << width) - 1) << ((start + k) % segments * width) for k in places)
    return mask - (1 << 64) if mask >> 63 else mask


def chain_keys(distance: int, segments: int = SEGMENTS) -> list[tuple[int, int]]:
    """Pairs (start, mask): for some chain's start, linked fingerprints share the bits of the mask.

    A chain's first k segments may differ in floor(k * distance / segments) bits.  While that is
    0 they are equal.  The segments up to the next budget of 2 hold one difference at most, so
    one half of them is equal.
    """
    budget = [k * distance // segments for k in range(1, segments + 1)]
    equal = [k for k in range(segments) if budget[k] == 0]
    single = [k for k in range(segments) if budget[k] == 1]
    if not equal:
        raise ValueError("more segments than differing bits are needed")
    middle = len(single) // 2
    halves = [single[:middle], single[middle:]] if middle else [[]]
    return [(start, _mask(start, (*equal, *half), segments)) for start in range(segments) for half in halves]


def keeps_budgets(differing: Column, key: Column, distance: int, segments: int = SEGMENTS) -> Column:
    """Whether the ``differing`` bits of two fingerprints keep every budget of a key's chain.

    ``key`` is the place in ``chain_keys``.  A budget is checked where it is about to grow, and the
    last one covers all bits.
    """
    starts = [start for start, _ in chain_keys(distance, segments)]
    kept = F.lit(True)
    for k in range(1, segments):
        budget = k * distance // segments
        if (k + 1) * distance // segments > budget:
            masks = F.array(*[F.lit(_mask(start, range(k), segments)).cast("long") for start in starts])
            kept &= F.bit_count(differing.bitwiseAND(F.get(masks, key))) <= budget
    return kept & (F.bit_count(differing) <= distance)


def links(prints: DataFrame, distance: int = 2, segments: int = SEGMENTS) -> DataFrame:
    """Pairs ``a < b`` of the distinct ``fingerprint`` values that differ in few bits.

    Each pair appears once or more.  Copies of one fingerprint are one row here, so that a large
    group of copies costs no more than a single document.
    """
    keys = F.array(*[F.struct(F.lit(n).alias("n"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
                     for n, (_, mask) in enumerate(chain_keys(distance, segments))])
    keyed = prints.select("fingerprint").distinct() \
        .select("fingerprint", F.explode(keys).alias("key")) \
        .select("fingerprint", "key.n", "key.bits")
    left = keyed.withColumnRenamed("fingerprint", "a")
    right = keyed.withColumnRenamed("fingerprint", "b")
    return left.join(right, ["n", "bits"]) \
        .where((F.col("a") < F.col("b"))
               & keeps_budgets(F.col("a").bitwiseXOR(F.col("b")), F.col("n"), distance, segments)) \
        .select("a", "b")


def components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (``a``, ``b``) with the smallest node that it can reach.

    Alternates between linking every node's larger neighbours, then its smaller ones, to its
    smallest neighbour, until nothing changes.  Each round is written to the shared folder.
    """
    edges = materialize(edges.where("a <> b").distinct(), "links")
    state = _digest(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .where("a <> b").union(down).distinct()
        edges = materialize(small, "links")
        before, state = state, _digest(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _digest(edges: DataFrame) -> tuple:
    hashed = F.xxhash64(F.greatest("a", "b"), F.least("a", "b")).cast("decimal(20,0)")
    return tuple(edges.agg(F.count("*"), F.sum(hashed)).first())


def group_near_duplicates(docs: DataFrame, words_per_shingle: int = 3,
                          distance: int = 2) -> DataFrame:
    """``row_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    ``docs`` has ``row_id`` and ``text``.  Rows whose fingerprints differ in at most ``distance``
    bits are linked; ``component_id`` is the smallest ``row_id`` that can be reached over links,
    the row's own included.  Null, empty and blank texts share fingerprint 0 and are linked like
    any others.  Repeated rows each give a row; a null ``row_id`` counts for no component's
    smallest id.  Other columns are left out.
    """
    prints = materialize(fingerprints(docs, words_per_shingle), "fingerprints")
    roots = components(links(prints, distance))
    first = prints.groupBy("fingerprint").agg(F.min("row_id").alias("first_id")) \
        .join(roots, F.col("fingerprint") == F.col("node"), "left") \
        .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    least = first.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = first.join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("row_id", "fingerprint", "component_id")
