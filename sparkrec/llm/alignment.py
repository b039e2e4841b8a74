"""Align the tokens that two tokenizers make of the same text.

Both tokenizers encode the whole text.  Where a token of each ends at the same byte, and the next
token of each starts with a space, the text is cut into windows of about a word.  The same windows
come up again and again, so each pair of id tuples is aligned once in a block of texts, and all places
that have it take over the result.

Two tokens are linked if they end at the same byte.  One of them is then the end of the other, so the
two vocabularies fix which pairs are possible: their number does not grow with the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sparkrec.llm.batches import parts
from sparkrec.llm.byte_pairs import encode_texts, take_ragged, vocabulary
from sparkrec.session import materialize

BLOCK_BYTES = 2 << 20
#: Added to ids of B to tell them from ids of A.
OF_B = 1 << 24
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<int>"


def piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes that each id of a model with byte fallback stands for."""
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]


class TokenTable:
    """Bytes, sizes and leading spaces of a vocabulary's tokens."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        self.size = np.array([len(p) for p in pieces], np.int64)
        self.spaced = np.array([p[:1] == b" " for p in pieces])
        self.flat = np.frombuffer(b"".join(pieces), np.uint8)
        self.start = np.concatenate([[0], np.cumsum(self.size)])

    def join(self, ids: np.ndarray) -> bytes:
        return take_ragged(self.flat, self.start, ids)[0].tobytes()


def possible_links(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Sorted ``a_id << 32 | b_id`` of all pairs of tokens of which one is the end of the other."""
    owners: tuple[dict[bytes, list[int]], dict[bytes, list[int]]] = ({}, {})
    for table, pieces in zip(owners, (a, b)):
        for i, piece in enumerate(pieces):
            if piece:
                table.setdefault(piece, []).append(i)
    pairs = {i << 32 | j for i, p in enumerate(a) for cut in range(len(p)) for j in owners[1].get(p[cut:], ())}
    pairs |= {i << 32 | j for j, p in enumerate(b) for cut in range(len(p)) for i in owners[0].get(p[cut:], ())}
    return np.array(sorted(pairs), np.int64)


class Aligner:
    """Both vocabularies, and the pairs of their tokens that can be linked."""

    def __init__(self, ranks: str, model: bytes):
        self.vocab = vocabulary(ranks)
        self.model = SentencePieceProcessor(model_proto=model)
        self.a = TokenTable(self.vocab.pieces.to_pylist())
        self.b = TokenTable(piece_bytes(self.model))
        self.possible = possible_links(self.a.pieces, self.b.pieces)
        self.names = TokenTable([f"{i}{mark}".encode() for i in range(max(len(self.a.pieces), len(self.b.pieces)))
                                 for mark in ",|;"])

    def align(self, texts: list[str]) -> list[tuple[int, int, str, np.ndarray]]:
        """Token counts, groups and links of each text; a text that its tokens do not spell has none."""
        spaced = [" " + t if t else "" for t in texts]
        tokens = []
        for text, a, b in zip(spaced, encode_texts(spaced, self.vocab), self.model.encode(texts, num_threads=1)):
            a, b = a.astype(np.int64), np.array(b, np.int64)
            raw = text.encode("utf-8", "surrogatepass")
            tokens.append((a, b) if raw and self.a.join(a) == raw == self.b.join(b) else None)
        found = self.groups([t for t in tokens if t]) if any(tokens) else iter(())
        return [(len(t[0]), len(t[1]), *next(found)) if t else (0, 0, "", np.zeros(0, np.int32)) for t in tokens]

    def groups(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[str, np.ndarray]]:
        """Cut texts into windows, align each distinct one, and put each text together from them."""
        a, b = (np.concatenate(side) for side in zip(*texts))
        opens = [np.cumsum(t.size[ids]) - t.size[ids] for t, ids in ((self.a, a), (self.b, b))]
        shared = np.intersect1d(opens[0][self.a.spaced[a]], opens[1][self.b.spaced[b]], assume_unique=True)
        at_a, at_b = (np.append(np.searchsorted(o, shared), len(o)) for o in opens)
        ids = np.empty(len(a) + len(b), np.int32)
        ids[np.arange(len(a)) + np.repeat(at_b[:-1], np.diff(at_a))] = a
        ids[np.arange(len(b)) + np.repeat(at_a[1:], np.diff(at_b))] = b + OF_B
        windows = pa.Array.from_buffers(pa.binary(), len(shared), [
            None, pa.py_buffer((4 * (at_a + at_b)).astype(np.int32)), pa.py_buffer(ids)]).dictionary_encode()
        text, text_at, links, links_at = self.windows(windows.dictionary)
        which = windows.indices.to_numpy()
        text, text_sizes = take_ragged(text, text_at, which)
        links, link_sizes = take_ragged(links, links_at, which)
        text = text.tobytes()
        first = np.searchsorted(at_a, np.cumsum([0, *[len(t[0]) for t in texts]]))
        text_ends, link_ends = (np.append(0, np.cumsum(s))[first].tolist() for s in (text_sizes, link_sizes))
        for k in range(len(texts)):
            yield text[text_ends[k]:text_ends[k + 1] - 1].decode(), links[link_ends[k]:link_ends[k + 1]]

    def windows(self, windows: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Groups and links of each window (ids of A, then of B): flat texts and links, with their starts."""
        edges = np.append(0, np.cumsum(pc.binary_length(windows).to_numpy() // 4))
        ids = np.frombuffer(b"".join(windows.to_pylist()), np.int32)
        of_b = ids >= OF_B
        a, b = ids[~of_b].astype(np.int64), ids[of_b].astype(np.int64) - OF_B
        end_a, end_b = np.cumsum(self.a.size[a]), np.cumsum(self.b.size[b])
        last_a, last_b = (np.isin(x, y, assume_unique=True) for x, y in ((end_a, end_b), (end_b, end_a)))
        from_a, from_b = (np.append(0, np.flatnonzero(x) + 1) for x in (last_a, last_b))
        name = np.empty(len(ids), np.int64)
        name[np.arange(len(a)) + from_b[np.cumsum(last_a) - last_a]] = 3 * a + last_a
        name[np.arange(len(b)) + from_a[np.cumsum(last_b) - last_b + 1]] = 3 * b + 2 * last_b
        text, sizes = take_ragged(self.names.flat, self.names.start, name)
        links = np.searchsorted(self.possible, a[last_a] << 32 | b[last_b]).astype(np.int32)
        return text, np.append(0, np.cumsum(sizes))[edges], links, np.append(0, np.cumsum(name % 3 == 2))[edges]


@lru_cache(maxsize=1)
def aligner(ranks: str, model: bytes) -> Aligner:
    return Aligner(ranks, model)


def align_documents(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """``doc_id``, token counts, ``groups`` and ``links`` for each row of ``docs`` (``doc_id``, ``text``).

    Tokenizer A is a byte-level BPE file, B a sentence-piece model with byte fallback, which puts a
    space before the text; A encodes the text with that space.  ``groups`` lists the ids between
    shared ends, as ``a1,a2|b1;a3|b2,b3``.  ``links`` holds the places of the linked pairs in
    ``possible_links``.  A text that is null or empty, or that the ids of either tokenizer do not
    spell, has no tokens.  Strings of special tokens are plain text.  Long texts are aligned whole.
    Repeated rows and null ids each give a row, an empty table none; other columns are left out.
    """
    ranks, model = Path(a_path).read_text(), Path(b_path).read_bytes()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(ranks, model)
        for part in parts(batches, limit=BLOCK_BYTES):
            found = both.align([t or "" for t in part.column(1).to_pylist()])
            n_a, n_b, groups, links = zip(*found)
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
                pa.array([len(x) for x in links], pa.int64()), pa.array(groups, pa.string()),
                pa.array(links, pa.list_(pa.int32()))], names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, ALIGNED)


def count_links(aligned: DataFrame, a_path: str, b_path: str) -> tuple[np.ndarray, np.ndarray]:
    """How often each possible pair is linked in all texts, and whether no other pair of its B id is
    linked more often.

    Tasks add up their own texts first.  The two arrays have an entry per possible pair.
    """
    both = aligner(Path(a_path).read_text(), Path(b_path).read_bytes())
    size = len(both.possible)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["link", "n"])

    sums = aligned.select("links").mapInArrow(add, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    sums = sums.toArrow()
    counts = np.zeros(size, np.int64)
    counts[sums["link"].to_numpy()] = sums["n"].to_numpy()
    b_ids = both.possible & 0xFFFFFFFF
    most = np.zeros(len(both.b.pieces), np.int64)
    np.maximum.at(most, b_ids, counts)
    return counts, counts == most[b_ids]


def rate_links(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """``align_documents`` with ``groups_sha256`` for ``groups``, and each text's links rated.

    ``count_sum`` adds up how often each of the text's links occurs in all texts.  ``n_best`` counts
    those links whose pair is the most frequent one of its B id, ties included.
    """
    hashed = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = materialize(align_documents(docs, a_path, b_path).withColumn("groups_sha256", hashed)
                          .drop("groups"), "aligned-tokens")
    counts, best = count_links(aligned, a_path, b_path)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(5)
            flat = column.flatten().to_numpy()
            ends = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
            sums = [np.concatenate([[0], np.cumsum(x[flat], dtype=np.int64)]) for x in (best, counts)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], *[pa.array(s[ends[1:]] - s[ends[:-1]]) for s in sums]],
                names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_best", "count_sum"])

    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links").mapInArrow(
        rate, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_best long, count_sum long")
