"""Documents linked by the Jaccard similarity of their word shingles, by a token-group matrix.

Similar documents are put into groups.  For a group, the matrix holds the union of its documents'
shingles and, for each shingle, the documents that have it.  A query first counts its shingles in
the union, which bounds its overlap with every document of the group; only a group that can hold a
partner is opened, and its documents are then compared exactly.

Which groups a document has to query follows from a count of differences.  Two linked sets differ in
few shingles.  If all shingles are dealt into one part more than that by their hash, some part is the
same in both sets.  So documents that share no part need no comparison, and a passage that many
documents hold makes no candidates unless it fills a whole part.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.batches import parts
from sparkrec.llm.near_duplicates import components
from sparkrec.session import materialize

GROUP_SHINGLES = 1 << 17
DEALS = 8
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = 0xC2B2AE3D27D4EB4F

COLUMNS = {"n_shingles": ("long", pa.int64()), "content": ("binary", pa.binary()),
           "keys": ("array<long>", pa.list_(pa.int64())), "shingles": ("binary", pa.binary())}


def shingle_set(text: str | None, words_per_shingle: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    ASCII letters count as lower case.  A text with fewer words than a shingle is one shingle; one
    without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    runs = [words[i:] for i in range(words_per_shingle)]
    shingles = map(b" ".join, zip(*runs)) if runs[-1] else [b" ".join(words)]
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, shingles), np.uint64))


def size_classes(percent: int) -> list[int]:
    """Least set size of each class; a class spans a little more than two linked sets can differ."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 108 // percent))
    return bounds


def part_keys(shingles: np.ndarray, percent: int, classes: list[int]) -> np.ndarray:
    """Hashes of the set's parts; two different sets that are linked share at least one.

    Each pair of sets is found in the size class of the smaller one, so a set has keys for every
    class that a smaller partner can lie in.  A part without shingles says nothing and gets no key;
    a set with such a part is dealt once more in another way, as is any partner that it could miss.
    """
    size = len(shingles)
    least = -(-size * percent // 100)
    keys = []
    for c in range(bisect_right(classes, least) - 1, bisect_right(classes, size)):
        differing = (classes[c + 1] - 1) * (100 - percent) // percent
        if not differing:
            continue
        for deal in range(DEALS):
            seed = np.uint64((c * DEALS + deal + 1) * _MIX % (1 << 64))
            part = ((shingles ^ seed) * _ODD >> np.uint64(24)) % np.uint64(differing + 1)
            order = np.argsort(part, kind="stable")
            used, starts = np.unique(part[order], return_index=True)
            sums = np.add.reduceat(shingles[order], starts)
            if deal == DEALS - 1 and len(used) <= differing:
                empty = np.setdiff1d(np.arange(differing + 1, dtype=np.uint64), used)
                used, sums = np.append(used, empty), np.append(sums, np.zeros_like(empty))
            mixed = (sums ^ sums >> np.uint64(29)) * _ODD + used * np.uint64(_MIX)
            keys.append((mixed ^ mixed >> np.uint64(32)) * np.uint64(_MIX) + seed)
            if len(used) > differing:
                break
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


class GroupMatrix:
    """The shingles of a group of sets, each with the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        flat = np.concatenate(sets)
        order = np.argsort(flat, kind="stable")
        self.owners = owners[order]
        self.union, starts = np.unique(flat[order], return_index=True)
        self.starts = np.append(starts, len(flat))

    def linked(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Numbers of the sets that are at least ``percent`` similar to ``query``."""
        at = np.searchsorted(self.union, query)
        at[at == len(self.union)] = 0
        at = at[self.union[at] == query]
        if 100 * len(at) < percent * max(len(query), self.sizes.min()):
            return np.zeros(0, np.int64)
        first, count = self.starts[at], self.starts[at + 1] - self.starts[at]
        places = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        common = np.bincount(self.owners[places], minlength=len(self.sizes))
        return np.flatnonzero(100 * common >= percent * (len(query) + self.sizes - common))


def joined_sets(queries: list[np.ndarray], members: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs that connect what links between ``queries`` and ``members`` connect.

    Both are numbered together, members first.  There are fewer pairs than sets, however many links.
    """
    matrix = GroupMatrix(members)
    root = np.arange(len(members) + len(queries))
    pairs = []
    for i, query in enumerate(queries, len(members)):
        near = matrix.linked(query, percent)
        roots = np.unique(root[near])
        if len(roots):
            pairs += [(i, int(r)) for r in roots]
            root[np.isin(root, roots)] = root[i] = roots[0]
    return pairs


def _set_rows(docs: DataFrame, words_per_shingle: int, names: list[str],
              values: Callable[[np.ndarray], tuple]) -> DataFrame:
    """The columns ``names`` with the ``values`` of each document's shingles, beside its ``row_id``."""
    fields = pa.schema([("row_id", pa.int64()), *[(n, COLUMNS[n][1]) for n in names]])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            found = [values(shingle_set(t, words_per_shingle)) for t in part.column(1).to_pylist()]
            columns = {n: [f[i] for f in found] for i, n in enumerate(names)}
            yield pa.RecordBatch.from_pydict({"row_id": part.column(0), **columns}, schema=fields)

    return docs.select(F.col("row_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(convert, ", ".join(["row_id long", *[f"{n} {COLUMNS[n][0]}" for n in names]]))


def _content(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _connect(pairs: DataFrame, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` between the sets of each row's ``queries`` and ``members``."""

    def open_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sides = [batch.column(c)[i].values for c in (1, 0)]
                ids = np.concatenate([s.field("set_id").to_numpy() for s in sides])
                members, queries = ([np.frombuffer(b, np.uint64) for b in s.field("shingles").to_pylist()]
                                    for s in sides)
                found = np.array(joined_sets(queries, members, percent), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(ids[found[:, 0]]), pa.array(ids[found[:, 1]])],
                                                 names=["a", "b"])

    return pairs.select("queries", "members").mapInArrow(open_groups, "a long, b long").where("a <> b")


def link_similar(docs: DataFrame, words_per_shingle: int = 3, percent: int = 90) -> DataFrame:
    """``row_id``, ``n_shingles`` and ``component_id`` for each row of ``docs`` (``row_id``, ``text``).

    Two documents are linked if their sets of distinct shingles have a Jaccard similarity of at
    least ``percent`` / 100.  ``component_id`` is the smallest ``row_id`` that can be reached over
    links, the row's own included.  Null, empty and blank texts have no shingles and no links.
    Repeated rows each give a row; a null ``row_id`` counts for no component's smallest id.  An
    empty table gives no rows.  Other columns are left out.

    Equal sets are compared as one.  Groups are cut at ``GROUP_SHINGLES`` shingles, so no task holds
    a large group of near copies: its pieces first query one piece, and then only documents that
    this has not connected query further ones.
    """
    classes = size_classes(percent)
    rows = _set_rows(docs, words_per_shingle, ["n_shingles", "content", "keys"], lambda s: (
        len(s), _content(s), part_keys(s, percent, classes).view(np.int64)))
    rows = materialize(rows.withColumn("at", F.monotonically_increasing_id()), "shingle-parts")
    sets = materialize(rows.where("n_shingles > 0").groupBy("content").agg(
        F.min("row_id").alias("first_id"), F.min("at").alias("set_id"),
        F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")), "sets")

    keyed = sets.select("set_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last")) \
        .where("leader < last").select("key", "leader")
    shared = materialize(keyed.join(shared, "key"), "shared-parts")
    groups, places = _groups(docs, sets, shared, words_per_shingle)

    hub = groups.where("piece = 0").select("label", F.col("members").alias("hub"))
    near = _connect(groups.select(F.col("members").alias("queries"), "members"), percent).union(
        _connect(groups.where("piece > 0").join(hub, "label").select(
            F.col("members").alias("queries"), F.col("hub").alias("members")), percent))
    roots = components(near)
    edges = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
    roots = components(edges.union(_connect(_open_pairs(groups, places, shared, roots), percent)))

    named = sets.select("content", "first_id", "set_id").join(roots, F.col("set_id") == F.col("node"), "left") \
        .withColumn("root", F.coalesce("root", "set_id"))
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = named.join(least, "root").select("content", "component_id")
    alone = rows.where("n_shingles = 0").select("row_id", "n_shingles", F.col("row_id").alias("component_id"))
    return rows.where("n_shingles > 0").join(named, "content") \
        .select("row_id", "n_shingles", "component_id").union(alone)


def _groups(docs: DataFrame, sets: DataFrame, shared: DataFrame,
            words_per_shingle: int) -> tuple[DataFrame, DataFrame]:
    """Groups (``label``, ``piece``, ``members``) of the sets that share a part, and each set's place.

    A set joins the group of the smallest set that it shares a part with.  A group of many
    shingles is cut into pieces.
    """
    labels = shared.groupBy("set_id").agg(F.min("leader").alias("label")).join(sets.drop("keys"), "set_id")
    pieces = labels.groupBy("label").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("pieces"))
    places = materialize(labels.join(pieces, "label").select(
        "set_id", "first_id", "content", "label",
        F.pmod(F.xxhash64("set_id"), "pieces").alias("piece")), "group-places")
    wanted = places.select("first_id").distinct()
    texts = docs.select(F.col("row_id").cast("long"), "text") \
        .join(wanted, F.col("row_id").eqNullSafe(F.col("first_id")), "left_semi")
    shingles = _set_rows(texts, words_per_shingle, ["content", "shingles"],
                         lambda s: (_content(s), s.tobytes()))
    groups = places.join(shingles.drop("row_id"), "content") \
        .groupBy("label", "piece", "set_id").agg(F.first("shingles").alias("shingles")) \
        .groupBy("label", "piece").agg(F.collect_list(F.struct("set_id", "shingles")).alias("members"))
    return materialize(groups, "shingle-groups"), places.select("set_id", "label", "piece")


def _open_pairs(groups: DataFrame, places: DataFrame, shared: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs of groups that hold sets with a common part that are not connected yet."""
    placed = places.join(roots, F.col("set_id") == F.col("node"), "left") \
        .select("set_id", F.struct("label", "piece").alias("place"), F.coalesce("root", "set_id").alias("root"))
    known = shared.select("set_id", "key").join(placed, "set_id")
    split = known.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")) \
        .where("least < most").select("key", "least")
    known = materialize(known.join(split, "key").select("key", "place", F.col("root") != F.col("least"))
                        .toDF("key", "place", "apart").distinct(), "open-parts")
    pairs = known.where("apart").select("key", F.col("place").alias("a")) \
        .join(known.select("key", F.col("place").alias("b")), "key").where("a <> b") \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    sides = {side: groups.select(F.struct("label", "piece").alias(side), F.col("members").alias(name))
             for side, name in (("a", "queries"), ("b", "members"))}
    return pairs.join(sides["a"], "a").join(sides["b"], "b")
