"""Token ids of a text column, with the text that they decode to."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.batches import parts
from sparkrec.llm.byte_pairs import decode_ids, encode_texts, vocabulary


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian 32-bit integers) and ``decoded`` for each document.

    ``decoded`` is made from the ids alone.  A null text counts as empty and has no ids.  Repeated
    rows, null ids and ties each give a row of their own; other columns are left out.  Each
    distinct word of a block of texts is encoded once.
    """
    text = Path(vocabulary_path).read_text()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(text)
        for part in parts(batches):
            all_ids = list(encode_texts(part.column(1).to_pylist(), vocab))
            yield pa.RecordBatch.from_arrays([
                part.column(0),
                pa.array([ids.astype("<u4").tobytes() for ids in all_ids], pa.binary()),
                pa.array([decode_ids(ids, vocab) for ids in all_ids], pa.binary()),
            ], names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(encode, "doc_id long, ids binary, decoded binary")
