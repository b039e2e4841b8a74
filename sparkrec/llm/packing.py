"""Pack tokenized documents into training sequences of several context sizes."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.batches import parts
from sparkrec.llm.byte_pairs import encode_texts, vocabulary

WINDOWS = (128, 256, 512, 1024)
STEP_TOKENS = 65_536

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
          "offset long, window int, step_group long")


def pack_lengths(lengths: list[int], windows: tuple[int, ...] = WINDOWS) -> np.ndarray:
    """Cut and place documents of the given lengths; rows (document, start, length, sequence,
    offset, window).

    A document's full longest windows stand alone.  Its rest is routed to the smallest window
    that holds it.  From the longest window down, each rest opens a sequence, whose gap takes
    the longest rests that fit from shorter windows and, when none fits, the start of one more.
    Only the last sequence can have a gap left.
    """
    top = windows[-1]
    rows: list[tuple[int, int, int, int, int, int]] = []
    pools: list[list[tuple[int, int, int]]] = [[] for _ in windows]
    sequence = 0
    for doc, length in enumerate(lengths):
        for start in range(0, length - top + 1, top):
            rows.append((doc, start, top, sequence, 0, top))
            sequence += 1
        if rest := length % top:
            pools[bisect_left(windows, rest)].append((doc, length - rest, rest))
    for tier in range(len(windows) - 1, -1, -1):
        while pools[tier]:
            room = windows[tier]
            piece = pools[tier].pop()
            while True:
                doc, start, length = piece
                taken = min(length, room)
                rows.append((doc, start, taken, sequence, windows[tier] - room, windows[tier]))
                room -= taken
                if taken < length:
                    rest = length - taken
                    pools[bisect_left(windows, rest)].append((doc, start + taken, rest))
                fits = bisect_right(windows, room)
                source = next((p for p in reversed(pools[:fits]) if p), None) \
                    or next((p for p in pools[:tier + 1] if p), None)
                if not room or not source:
                    break
                piece = source.pop()
            sequence += 1
    return np.array(rows, np.int64).reshape(-1, 6)


def step_groups(pieces: np.ndarray, step_tokens: int = STEP_TOKENS) -> np.ndarray:
    """A training step for each piece's sequence.

    A step holds sequences of one window.  They are dealt in turns, back and forth, from the
    costliest down (attention cost: squared piece lengths), so that steps take equal time.
    """
    sequence, window, length = pieces[:, 3], pieces[:, 5], pieces[:, 2]
    count = int(sequence.max()) + 1 if len(pieces) else 0
    cost = np.bincount(sequence, length.astype(float) ** 2, count)
    size = np.zeros(count, np.int64)
    size[sequence] = window
    group, used = np.zeros(count, np.int64), 0
    for w in np.unique(size):
        own = np.flatnonzero(size == w)
        own = own[np.argsort(-cost[own], kind="stable")]
        groups = -(-len(own) * int(w) // step_tokens)
        turn, place = np.divmod(np.arange(len(own)), groups)
        group[own] = used + np.where(turn % 2, groups - 1 - place, place)
        used += groups
    return group[sequence]


def pack_documents(docs: DataFrame, vocabulary_path: str, windows: tuple[int, ...] = WINDOWS,
                   end_id: int = 0, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """One row per placed piece of each document of ``docs`` (``doc_id``, ``text``).

    A document's tokens are the ids of its text and then ``end_id``; a null or empty text has
    only ``end_id``.  ``ids`` are the piece's tokens as little-endian 32-bit integers, ``start``
    counts the document's tokens before it, ``offset`` its place in the sequence, ``window`` the
    context size that the sequence is made for.  Repeated rows are documents of their own, also
    under one ``doc_id`` or a null one.  Other columns are left out.

    Documents are packed where they are read, a block of texts at a time: nothing is shuffled, a
    hot source costs no more than others, and a block leaves one sequence with a gap at most.
    """
    text = Path(vocabulary_path).read_text()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(text)
        sequences = groups = TaskContext.get().partitionId() << 40
        for batch in parts(batches, limit=32 << 20):
            tokens = [np.append(ids, end_id).astype("<u4")
                      for ids in encode_texts(batch.column(1).to_pylist(), vocab)]
            pieces = pack_lengths([len(t) for t in tokens], windows)
            group = step_groups(pieces, step_tokens)
            doc, start, length, sequence, offset, window = pieces.T
            keys = batch.column(0)
            for i in range(0, len(pieces), 4096):
                part = slice(i, i + 4096)
                owner = doc[part].tolist()
                ids = [tokens[d][s:s + n].tobytes()
                       for d, s, n in zip(owner, start[part].tolist(), length[part].tolist())]
                yield pa.RecordBatch.from_arrays([
                    keys.take(pa.array(owner)), pa.array(start[part]), pa.array(length[part]),
                    pa.array(ids, pa.binary()), pa.array([len(tokens[d]) for d in owner], pa.int64()),
                    pa.array(sequence[part] + sequences), pa.array(offset[part]),
                    pa.array(window[part].astype(np.int32)), pa.array(group[part] + groups),
                ], names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset",
                          "window", "step_group"])
            sequences += int(sequence.max()) + 1
            groups += int(group.max()) + 1

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(pack, PIECES)
