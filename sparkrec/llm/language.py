"""Languages of texts, also of mixed ones.

Each word is scored under every language by its letter groups.  Unicode ranges of scripts narrow
a word's candidates to the languages that are written in its script.  A Viterbi pass over the
words, with a penalty for each change of language, then labels spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.batches import parts

BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0
UNKNOWN = "und"
PART_BYTES = 2 << 20
#: First code points of script ranges, and their names.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "indic"),
    (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"),
    (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"),
    (0xF900, "han"), (0xFB00, "other"),
)
SCRIPT_STARTS = np.array([s for s, _ in SCRIPTS])
SCRIPT_NAMES = sorted({n for _, n in SCRIPTS})
SCRIPT_IDS = np.array([SCRIPT_NAMES.index(n) for _, n in SCRIPTS])


@dataclass
class Words:
    """Words of a block of texts: the text that each belongs to, and its letter groups."""

    text: np.ndarray
    script: np.ndarray
    groups: np.ndarray
    starts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Words (runs of letters, lower-cased) with the buckets of their groups of 1 to 3 letters."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL]+", " ")
    lists = pc.split_pattern(pc.utf8_trim(spaced, " "), " ")
    text = pc.list_parent_indices(lists).to_numpy()
    flat = lists.flatten()
    keep = pc.greater(pc.binary_length(flat), 0)
    text, flat = text[keep.to_numpy(zero_copy_only=False)], flat.filter(keep)
    sizes = pc.utf8_length(flat).to_numpy().astype(np.int64) + 1
    line = " ".join(flat.to_pylist()) + " " if len(flat) else ""
    points = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    before = np.concatenate([[32, 32], points])[:-2]
    last = np.concatenate([[32], points])[:-1]
    before = np.where(last == 32, 32, before)
    pairs = last * 0x9E3779B1 + points
    triples = before * 0x85EBCA6B + pairs
    groups = np.stack([pairs, triples]) * 0x27D4EB2F >> 13 & BUCKETS - 1
    script = SCRIPT_IDS[np.searchsorted(SCRIPT_STARTS, points[starts], "right") - 1] \
        if len(points) else np.zeros(0, np.int64)
    return Words(text, script, groups, starts)


@dataclass
class LanguageModel:
    """Log probabilities of letter groups by language, and which scripts each is written in."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """Log probability of each word in each language; impossible ones are far below."""
        scores = np.zeros((len(words.text), len(self.languages)), np.float32)
        for k in range(len(self.languages)):
            by_letter = self.weights[0, words.groups[0], k] + self.weights[1, words.groups[1], k]
            scores[:, k] = np.add.reduceat(by_letter, words.starts)
        allowed = self.scripts[words.script]
        allowed[~allowed.any(axis=1)] = True
        return np.where(allowed, scores, scores.min(axis=1, keepdims=True) - 100)


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Count letter groups over all rows of ``labelled`` (``text``, ``lang``) with a language.

    Only counts by language and bucket leave the tasks, a table of fixed size per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        scripts: dict[str, np.ndarray] = {}
        for part in parts(batches, limit=PART_BYTES):
            lang = part.column(0)
            for name in pc.unique(lang).to_pylist():
                words = split_words(part.column(1).filter(pc.equal(lang, name)))
                if len(words.text):
                    own = totals.setdefault(name, np.zeros((2, BUCKETS), np.int64))
                    own += np.stack([np.bincount(g, minlength=BUCKETS) for g in words.groups])
                    seen = scripts.setdefault(name, np.zeros(len(SCRIPT_NAMES), np.int64))
                    seen += np.bincount(words.script, minlength=len(SCRIPT_NAMES))
        for name, own in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), pa.array([own.ravel()], pa.list_(pa.int64())),
                 pa.array([scripts[name]], pa.list_(pa.int64()))], names=["lang", "groups", "scripts"])

    rows = labelled.where("lang IS NOT NULL").select(F.col("lang").cast("string"), F.col("text").cast("string")) \
        .mapInArrow(count, "lang string, groups array<long>, scripts array<long>")
    sums = rows.select("lang", F.posexplode(F.concat("groups", "scripts")).alias("place", "n")) \
        .where("n > 0").groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums.lang.unique())
    table = np.zeros((len(languages), 2 * BUCKETS + len(SCRIPT_NAMES)))
    table[np.searchsorted(languages, sums.lang), sums.place] = sums.n
    groups = table[:, :2 * BUCKETS].reshape(-1, 2, BUCKETS) + 0.05
    weights = np.log(groups / groups.sum(axis=2, keepdims=True)).transpose(1, 2, 0).astype(np.float32)
    scripts = table[:, 2 * BUCKETS:]
    return LanguageModel(languages, np.ascontiguousarray(weights),
                         (scripts > 0.01 * scripts.sum(axis=1, keepdims=True)).T)


def best_path(scores: np.ndarray, text: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of each word, all texts side by side, one word of each per step.

    ``text`` numbers the texts in order.  A path gains a word's score and pays ``penalty`` for
    each change of language.
    """
    if not len(text):
        return np.zeros(0, np.int64)
    starts = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    sizes = np.diff(np.append(starts, len(text)))
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
    came = np.zeros(scores.shape, np.int16)
    same = np.arange(scores.shape[1])
    total = scores[starts].astype(np.float64)
    for step in range(1, sizes[0]):
        n = active[step]
        rows = starts[:n] + step
        now = total[:n]
        top = now.argmax(axis=1)[:, None]
        switched = np.take_along_axis(now, top, 1) - penalty
        stay = now >= switched
        came[rows] = np.where(stay, same, top)
        total[:n] = np.where(stay, now, switched) + scores[rows]
    path = np.zeros(len(text), np.int64)
    state = total.argmax(axis=1)
    for step in range(sizes[0] - 1, -1, -1):
        n = active[step]
        rows = starts[:n] + step
        path[rows] = state[:n]
        state[:n] = came[rows, state[:n]]
    return path


def label_languages(docs: DataFrame, model: LanguageModel,
                    penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``doc_id``, ``lang``, ``score`` and ``spans`` of each row of ``docs`` (``doc_id``, ``text``).

    ``spans`` are runs of words in one language (words are runs of letters, counted from 0).
    ``lang`` is the language of the most words, the first by name at a tie, and ``score`` its
    share of them.  Null texts and those without a letter are ``und`` with score 0 and no span.
    Repeated rows each give a row; other columns are left out.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        n_langs = len(model.languages)
        for part in parts(batches, limit=PART_BYTES):
            n = part.num_rows
            words = split_words(part.column(1))
            lang, score, spans = np.full(n, n_langs), np.zeros(n), [[] for _ in range(n)]
            if n_langs and len(words.text):
                path = best_path(model.word_scores(words), words.text, penalty)
                votes = np.bincount(words.text * n_langs + path, minlength=n * n_langs).reshape(n, -1)
                total = votes.sum(axis=1)
                lang = np.where(total > 0, votes.argmax(axis=1), n_langs)
                score = votes.max(axis=1) / np.maximum(total, 1)
                cut = np.flatnonzero(np.concatenate([[True], (np.diff(words.text) != 0) | (np.diff(path) != 0)]))
                first = np.searchsorted(words.text, words.text[cut])
                for t, k, a, b in zip(words.text[cut].tolist(), path[cut].tolist(), (cut - first).tolist(),
                                      (np.append(cut[1:], len(path)) - first).tolist()):
                    spans[t].append({"first_word": a, "end_word": b, "lang": model.languages[k]})
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array(names[lang].tolist(), pa.string()), pa.array(score, pa.float64()),
                pa.array(spans, pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()),
                                                    ("lang", pa.string())])))],
                names=["doc_id", "lang", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        label, "doc_id long, lang string, score double, "
               "spans array<struct<first_word: long, end_word: long, lang: string>>")
