"""Token alignment against the two public libraries and a plain walk over byte offsets."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sparkrec.llm import alignment

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]


@pytest.fixture(scope="module")
def tokenize():
    """Ids and bytes of every token of a text, by both libraries."""
    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    hidden = [x for x in range(256) if x not in PRINTABLE]
    to_byte = {chr(x): x for x in PRINTABLE} | {chr(256 + i): x for i, x in enumerate(hidden)}

    def both(text):
        found = a.encode(" " + text, add_special_tokens=False)
        pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
        return ([(i, bytes(to_byte[c] for c in t)) for i, t in zip(found.ids, found.tokens)],
                [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
                 for i, p in pieces])

    return both


def _walk(a, b):
    """Groups and links by byte offset."""
    groups, links, ends = [], [], [0, 0]
    left, right = [], []
    a, b = list(a), list(b)
    while a or b:
        if ends[0] <= ends[1]:
            left.append(a.pop(0))
            ends[0] += len(left[-1][1])
        else:
            right.append(b.pop(0))
            ends[1] += len(right[-1][1])
        if ends[0] == ends[1]:
            groups.append("|".join(",".join(str(i) for i, _ in side) for side in (left, right)))
            links.append((left[-1][0], right[-1][0]))
            left, right = [], []
    return ";".join(groups), links


def test_alignment_equals_a_walk_over_offsets(spark, tokenize):
    rng = random.Random(5)
    words = ["the", "unbelievable", "Straße", "naïve", "  ", "\n", "\t", "日本語", "🙂", "3.14159", "<|endoftext|>",
             "</s>", "<0x41>", "▁", "don't", "a", "aaaa" * 9, "\x00", "é", "é", "x=1;"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 25))) for _ in range(150)]
    texts += [None, "", " ", "a", "a", " lead", "trail ", "y" * 3000, "the cat " * 4000]
    rows = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, links int")
    expected = {}
    for i, t in enumerate(texts):
        a, b = tokenize(t) if t else ([], [])
        same = t and b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + t).encode()
        expected[i] = (len(a), len(b), *_walk(a, b)) if same else (0, 0, "", [])
    count = Counter(link for e in expected.values() for link in e[3])
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    got = alignment.rate_links(rows.repartition(3), *PATHS).collect()
    assert len(got) == len(texts) and sum(e[0] > 0 for e in expected.values()) > 50
    for r in got:
        n_a, n_b, groups, links = expected[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups) == (n_a, n_b, len(links))
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert r.count_sum == sum(count[x] for x in links)
        assert r.n_best == sum(count[x] == best[x[1]] for x in links)


def test_empty_table_and_null_ids(spark):
    rows = spark.createDataFrame([(None, "a word"), (None, "a word"), (1, None)], "doc_id long, text string")
    got = alignment.rate_links(rows, *PATHS)
    assert sorted((str(r.doc_id), r.n_a) for r in got.collect()) == [("1", 0), ("None", 2), ("None", 2)]
    assert alignment.rate_links(rows.limit(0), *PATHS).count() == 0
