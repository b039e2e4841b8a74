"""The similarity join of shingle sets against comparing all pairs."""

import random

import numpy as np
import pytest

from sparkrec.llm import shingle_join


def _words(text):
    return (text or "").lower().replace("\t", " ").split()


def _brute_force(rows, percent=90):
    """Smallest reachable id of each row, from all pairs of word-shingle sets."""
    sets = []
    for _, text in rows:
        w = _words(text)
        sets.append({tuple(w[i:i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set()))
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[k][0] for k in range(len(rows)) if group[k] == g) for g in group}
    return {rows[k][0]: (len(sets[k]), least[group[k]]) for k in range(len(rows))}


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + rng.randint(0, 1)] = [f"w{rng.randrange(500)}"][:rng.randint(0, 1)]
    return words


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: chains of edited copies of all lengths, exact copies, a shared passage, odd ones."""
    rng = random.Random(3)
    passage = [f"p{i}" for i in range(40)]
    texts = []
    for size in (3, 8, 9, 12, 20, 40, 41, 90, 150, 400):
        base = [f"w{rng.randrange(500)}" for _ in range(size)]
        texts += [" ".join(_edited(rng, base, rng.randint(0, max(1, size // 40)))) for _ in range(12)]
        texts += [" ".join(base).upper(), " ".join(base)]
    texts += [" ".join(passage + [f"w{rng.randrange(500)}" for _ in range(rng.randint(1, 30))]) for _ in range(40)]
    texts += [None, "", " \t\n", "one", "One", "one two", "a a a a a a a", "a a a a"]
    ids = rng.sample(range(-500, 500), len(texts))
    return list(zip(ids, texts))


def test_linked_sets_share_a_part():
    rng = np.random.default_rng(0)
    classes = shingle_join.size_classes(90)
    for size in [*range(9, 60), 200, 1000]:
        for _ in range(20):
            a = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
            changed = rng.integers(0, size // 19 + 1)
            b = np.unique(np.append(a[changed:], rng.integers(0, 1 << 63, changed).astype(np.uint64)))
            common = len(np.intersect1d(a, b))
            if 100 * common >= 90 * (len(a) + len(b) - common) and changed:
                keys = [set(shingle_join.part_keys(s, 90, classes).tolist()) for s in (a, b)]
                assert keys[0] & keys[1]


@pytest.mark.parametrize("group_shingles", [1 << 17, 300])
def test_components_equal_all_pairs(spark, rows, monkeypatch, group_shingles):
    monkeypatch.setattr(shingle_join, "GROUP_SHINGLES", group_shingles)
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in rows],
                                  "row_id long, text string, n_shingles int, content string")
    got = {r.row_id: (r.n_shingles, r.component_id) for r in shingle_join.link_similar(table).collect()}
    assert got == _brute_force(rows)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(30))
    table = spark.createDataFrame([(7, text), (7, text), (None, text + " end"), (9, text + " end"), (8, None)],
                                  "row_id long, text string")
    got = sorted(shingle_join.link_similar(table).collect(), key=str)
    assert [(r.row_id, r.component_id) for r in got] == [(7, 7), (7, 7), (8, 8), (9, 7), (None, 7)]
    assert shingle_join.link_similar(table.limit(0)).count() == 0
