"""Byte-pair encoding of whole columns of text.

A text is cut into words by character class, the distinct words of a block are
encoded once by folding ranked merges over their byte arrays, and the ids of
every text are put together from its words.  Decoding concatenates the byte
pieces of the ids.  All steps work on flat arrays of a block of texts, so memory
follows the block size and not the length of a text.
"""

from __future__ import annotations

import base64
import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 8 << 20
MATRIX_WIDTHS = (8, 16, 32, 64)
NO_MERGE = np.int32(2**31 - 1)
LETTER, NUMBER, OTHER, SPACE = range(4)
SPACES = (9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
          0x202F, 0x205F, 0x3000)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


class Vocabulary:
    """Byte pieces by id, and for each mergeable pair of ids its rank and the merged id."""

    def __init__(self, pieces: dict[int, bytes], merges: dict[tuple[int, int], tuple[int, int]],
                 whole_words: bool):
        self.whole_words = whole_words
        size = max(pieces) + 1
        table = [pieces.get(i, b"") for i in range(size)]
        self.pieces = pa.array(table, pa.binary())
        self.piece_bytes = np.frombuffer(b"".join(table), np.uint8)
        self.piece_starts = np.concatenate([[0], np.cumsum([len(p) for p in table])])
        self.byte_ids = np.full(256, -1, np.int32)
        for i, piece in pieces.items():
            if len(piece) == 1:
                self.byte_ids[piece[0]] = i
        keys = np.array([a << 20 | b for a, b in merges], np.int64)
        found = np.array(list(merges.values()), np.int32).reshape(-1, 2)
        self._bits = max(10, int(len(keys) * 4).bit_length())
        self._keys = np.full((1 << self._bits) + 64, -1, np.int64)
        self._found = np.full((len(self._keys), 2), NO_MERGE, np.int32)
        for key, slot, value in zip(keys.tolist(), self._slots(keys).tolist(), found):
            while self._keys[slot] != -1:
                slot += 1
            self._keys[slot] = key
            self._found[slot] = value

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self._bits)).astype(np.int64)

    def merge(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of each pair; rank NO_MERGE where there is none."""
        keys = left.astype(np.int64) << 20 | right
        slots = self._slots(keys)
        at = self._keys[slots]
        open_ = np.flatnonzero((at != keys) & (at != -1))
        while len(open_):
            slots[open_] += 1
            at = self._keys[slots[open_]]
            open_ = open_[(at != keys[open_]) & (at != -1)]
        found = self._found[slots]
        return found[:, 0], found[:, 1]


@lru_cache(maxsize=2)
def vocabulary(text: str) -> Vocabulary:
    """Parse a rank file (base64 piece and rank per line) or a tokenizer JSON file."""
    return _from_json(json.loads(text)) if text.lstrip().startswith("{") else _from_ranks(text)


def _from_ranks(text: str) -> Vocabulary:
    ranks = {base64.b64decode(a): int(b) for a, b in map(str.split, text.splitlines())}
    merges = {}
    for piece, rank in ranks.items():
        for cut in range(1, len(piece)):
            left, right = ranks.get(piece[:cut]), ranks.get(piece[cut:])
            if left is not None and right is not None:
                merges[left, right] = (rank, rank)
    return Vocabulary({r: p for p, r in ranks.items()}, merges, whole_words=True)


def _from_json(spec: dict) -> Vocabulary:
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"] for t in spec["added_tokens"]}
    ids = spec["model"]["vocab"]
    pieces = {i: bytes(to_byte[c] for c in t) for t, i in ids.items() if t not in special}
    merges = {}
    for rank, pair in enumerate(spec["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merges[ids[left], ids[right]] = (rank, ids[left + right])
    return Vocabulary(pieces, merges, whole_words=spec["model"].get("ignore_merges", False))


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or anything else."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)],
                     np.uint8)
    table[list(SPACES)] = SPACE
    return table


def word_starts(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Byte positions at which words start.

    ``data`` holds UTF-8 texts back to back, ``rows`` where the non-empty ones start.
    A word is a run of letters, of numbers or of other signs with at most one space
    before it, an English contraction, or white space that no word takes.
    """
    kind = _classes()[data]
    lead = (data & 0xC0) != 0x80
    wide = np.flatnonzero(data >= 0xC0)
    if len(wide):
        first = data[wide].astype(np.int32)
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        point = first & (0x7F >> size)
        for k in range(1, 4):
            more = size > k
            point[more] = point[more] << 6 | data[wide[more] + k] & 0x3F
        found = _classes()[point]
        for k in range(4):
            kind[wide[size > k] + k] = found[size > k]
    row = np.zeros(len(data) + 1, bool)
    row[rows] = True
    row[-1] = True
    start = row.copy()
    start[1:-1] |= kind[1:] != kind[:-1]
    after = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~row[1:-1]) + 1
    last = after - 1
    while len(more := np.flatnonzero(~lead[last])):
        last[more] -= 1
    start[last] = True
    start[after[data[after - 1] == 32]] = False
    quotes = np.flatnonzero((data == 39) & start[:-1])
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    for form in CONTRACTIONS:
        hit = quotes
        for k, byte in enumerate(form[1:], 1):
            hit = hit[(padded[hit + k] == byte) & ~row[np.minimum(hit + k, len(data))]]
        start[hit + 1] = False
        start[hit + len(form)] = True
    return np.flatnonzero(start[:-1])


def _fold_matrix(words: np.ndarray, sizes: np.ndarray, vocab: Vocabulary):
    """Fold merges over many short words at once; a row holds one word's ids."""
    n, width = words.shape
    ids = vocab.byte_ids[words]
    places = np.arange(width)
    after = np.tile(places + 1, (n, 1)).astype(np.int16)
    before = np.tile(places - 1, (n, 1)).astype(np.int16)
    alive = places < sizes[:, None]
    rank = np.full((n, width), NO_MERGE, np.int32)
    merged = np.zeros((n, width), np.int32)
    r, c = np.nonzero(alive[:, 1:])
    rank[r, c], merged[r, c] = vocab.merge(ids[r, c], ids[r, c + 1])
    rows = np.arange(n)
    while len(rows):
        at = rank[rows].argmin(axis=1)
        going = rank[rows, at] != NO_MERGE
        rows, at = rows[going], at[going]
        gone = after[rows, at]
        ids[rows, at] = merged[rows, at]
        alive[rows, gone] = False
        rank[rows, gone] = NO_MERGE
        rank[rows, at] = NO_MERGE
        follow = after[rows, gone]
        after[rows, at] = follow
        has = follow < sizes[rows]
        r, a, b = rows[has], at[has], follow[has]
        before[r, b] = a
        rank[r, a], merged[r, a] = vocab.merge(ids[r, a], ids[r, b])
        prior = before[rows, at]
        has = prior >= 0
        r, a, b = rows[has], prior[has], at[has]
        rank[r, a], merged[r, a] = vocab.merge(ids[r, a], ids[r, b])
    return ids[alive], alive.sum(axis=1)


def _fold_long(word: np.ndarray, vocab: Vocabulary) -> np.ndarray:
    """Fold merges over one long word with a heap, in n log n steps."""
    ids = vocab.byte_ids[word].tolist()
    n = len(ids)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    rank, merged = vocab.merge(np.array(ids[:-1]), np.array(ids[1:]))
    heap = [(k, i, ids[i], ids[i + 1], m)
            for i, (k, m) in enumerate(zip(rank.tolist(), merged.tolist())) if k != NO_MERGE]
    heapq.heapify(heap)
    while heap:
        _, i, left, right, new = heapq.heappop(heap)
        j = after[i]
        if ids[i] != left or j >= n or ids[j] != right:
            continue
        ids[i], ids[j], after[i] = new, -1, after[j]
        if after[i] < n:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < n:
                (k,), (m,) = vocab.merge(np.array([ids[a]]), np.array([ids[b]]))
                if k != NO_MERGE:
                    heapq.heappush(heap, (int(k), a, ids[a], ids[b], int(m)))
    return np.array([i for i in ids if i >= 0], np.int32)


def take_ragged(flat: np.ndarray, starts: np.ndarray, which: np.ndarray):
    """Concatenate the slices ``which`` of a ragged array; also return their sizes."""
    sizes = (starts[1:] - starts[:-1])[which]
    ends = np.cumsum(sizes)
    shift = np.repeat(starts[which] - ends + sizes, sizes)
    shift += np.arange(len(shift))
    return flat[shift], sizes


def encode_words(words: pa.Array, vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each distinct word, back to back, and where each word's ids start."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:][:len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    sizes = np.diff(offsets)
    parts, counts, order = [], [], []
    todo = np.ones(len(words), bool)
    if vocab.whole_words:
        whole = pc.index_in(words, value_set=vocab.pieces)
        known = np.flatnonzero(whole.is_valid().to_numpy(zero_copy_only=False))
        parts.append(whole.drop_null().to_numpy().astype(np.int32))
        counts.append(np.ones(len(known), np.int64))
        order.append(known)
        todo[known] = False
    low = 0
    for width in MATRIX_WIDTHS:
        rows = np.flatnonzero(todo & (sizes > low) & (sizes <= width))
        low = width
        if len(rows):
            at = offsets[rows][:, None] + np.arange(width)
            matrix = data[np.minimum(at, len(data) - 1)]
            ids, n = _fold_matrix(matrix, sizes[rows], vocab)
            parts.append(ids)
            counts.append(n)
            order.append(rows)
    for row in np.flatnonzero(todo & (sizes > low)):
        ids = _fold_long(data[offsets[row]:offsets[row + 1]], vocab)
        parts.append(ids)
        counts.append([len(ids)])
        order.append([row])
    if not order:
        return np.zeros(0, np.int32), np.zeros(1, np.int64)
    flat = np.concatenate(parts)
    starts = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int64)
    back = np.argsort(np.concatenate(order))
    flat, n = take_ragged(flat, starts, back)
    return flat, np.concatenate([[0], np.cumsum(n)])


def _cuts(text: bytes) -> list[bytes]:
    """Cut a text longer than a block where a word surely ends: at a space between letters."""
    parts = []
    while len(text) > BLOCK_BYTES:
        at = BLOCK_BYTES
        while at > 1 and not (text[at] == 32 and text[at - 1:at].isalpha()
                              and text[at + 1:at + 2].isalpha()):
            at = text.rfind(b" ", 0, at)
        if at < 2:
            break
        parts.append(text[:at])
        text = text[at:]
    return [*parts, text]


def encode_texts(texts: list[str | None], vocab: Vocabulary) -> Iterator[np.ndarray]:
    """Ids of each text in turn; a null text has none."""
    block: list[bytes] = []
    owners: list[int] = []
    size = 0
    pending: list[np.ndarray] = []
    done = 0

    def flush():
        nonlocal pending, done
        ids, ends = _encode_block(block, vocab)
        for k, owner in enumerate(owners):
            while done < owner:
                yield np.concatenate(pending) if len(pending) != 1 else pending[0]
                pending, done = [], done + 1
            pending.append(ids[ends[k]:ends[k + 1]])

    for i, text in enumerate(texts):
        for part in _cuts((text or "").encode("utf-8", "surrogatepass")):
            if block and size + len(part) > BLOCK_BYTES:
                yield from flush()
                block, owners, size = [], [], 0
            block.append(part)
            owners.append(i)
            size += len(part)
    if block:
        yield from flush()
        yield np.concatenate(pending)


def _encode_block(block: list[bytes], vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    buffer = b"".join(block)
    ends = np.concatenate([[0], np.cumsum([len(b) for b in block])])
    if not buffer:
        return np.zeros(0, np.int32), np.zeros(len(block) + 1, np.int64)
    starts = word_starts(np.frombuffer(buffer, np.uint8), np.unique(ends[:-1][ends[:-1] < ends[-1]]))
    offsets = np.append(starts, len(buffer)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts),
                                  [None, pa.py_buffer(offsets), pa.py_buffer(buffer)])
    coded = words.dictionary_encode()
    flat, at = encode_words(coded.dictionary, vocab)
    ids, sizes = take_ragged(flat, at, coded.indices.to_numpy())
    before = np.concatenate([[0], np.cumsum(sizes)])
    return ids, before[np.searchsorted(starts, ends)]


def decode_ids(ids: np.ndarray, vocab: Vocabulary) -> bytes:
    """The bytes that ``ids`` stand for: their pieces, concatenated."""
    step = BLOCK_BYTES
    return b"".join(take_ragged(vocab.piece_bytes, vocab.piece_starts, ids[i:i + step])[0].tobytes()
                    for i in range(0, len(ids), step))
