"""Tokenizing and packing, against the public tokenizer libraries and by round trips."""

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from sparkrec.llm import byte_pairs, packing, token_ids

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PARTS = ["'s", "'t", "'re", "'ll", "'", "''", " ", "  ", "\n", "\t", "　", "\xa0", "a", "é", "ß",
         "中", "1", "²", "!", "-", "🎉", "ll", "\x1c", "don't", "THE", "'D"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    # Made up: random mixtures of the signs that decide where words start, and long runs.
    rng = random.Random(3)
    mixed = ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(3000)]
    return [*mixed, None, "", " ", "a" * 5000, "=" * 3000, "the " * 9000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_ids_equal_the_library_and_decode(texts, name):
    lines = open(path(name), "rb").read().splitlines()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    expected = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    vocab = byte_pairs.vocabulary(open(path(name)).read())
    for text, ids in zip(texts, byte_pairs.encode_texts(texts, vocab), strict=True):
        assert ids.tolist() == expected.encode_ordinary(text or "")
        assert byte_pairs.decode_ids(ids, vocab) == (text or "").encode()


def test_long_texts_are_cut_where_words_end(monkeypatch):
    vocab = byte_pairs.vocabulary(open(path("byte_bpe_50k.tiktoken")).read())
    text = "one two  three' four\n\n five 66 " * 50
    whole = next(byte_pairs.encode_texts([text], vocab))
    monkeypatch.setattr(byte_pairs, "BLOCK_BYTES", 64)
    assert next(byte_pairs.encode_texts([text], vocab)).tolist() == whole.tolist()


def test_documents_keep_odd_rows(spark):
    rows = spark.createDataFrame([(1, "a b", 5), (1, "a b", 5), (None, None, 6), (2, "", 7)],
                                 "doc_id long, text string, ids long")
    got = token_ids.encode_documents(rows, path("byte_bpe_50k.tiktoken")).collect()
    assert sorted((r.doc_id or 0, bytes(r.decoded)) for r in got) == [(0, b""), (1, b"a b"), (1, b"a b"), (2, b"")]
    empty = token_ids.encode_documents(rows.limit(0), path("byte_bpe_50k.tiktoken"))
    assert empty.count() == 0


def test_pack_lengths_covers_each_token_once():
    lengths = [1, 5000, 1024, 300, 700, 90, 128, 2047, *range(1, 900, 7)]
    pieces = packing.pack_lengths(lengths)
    for doc, length in enumerate(lengths):
        own = sorted((s, n) for d, s, n, *_ in pieces.tolist() if d == doc)
        assert [s for s, _ in own] == np.cumsum([0, *[n for _, n in own]])[:-1].tolist()
        assert sum(n for _, n in own) == length
    gaps = 0
    for sequence in np.unique(pieces[:, 3]):
        own = pieces[pieces[:, 3] == sequence]
        own = own[np.argsort(own[:, 4])]
        assert own[:, 4].tolist() == np.cumsum([0, *own[:, 2]])[:-1].tolist()
        gaps += int(own[0, 5] - own[:, 2].sum() > 0)
    assert gaps <= 1


def test_packed_documents_hold_the_tokenizer_ids(spark, texts):
    tokenizer = Tokenizer.from_file(path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = [(i, t) for i, t in enumerate(texts[-300:])]
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"),
                                    path("byte_bpe_50k.json")).collect()
    found = {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.start)):
        found.setdefault(r.doc_id, []).extend(np.frombuffer(bytes(r.ids), "<u4").tolist())
    for i, text in rows:
        assert found[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_step_groups_are_balanced():
    pieces = packing.pack_lengths([1024] * 512 + [200] * 2000)
    group = packing.step_groups(pieces, 65_536)
    tokens = np.bincount(group, pieces[:, 2])
    assert tokens.max() <= 65_536
