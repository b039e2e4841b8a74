"""Toxic documents by multiple-instance learning.

Only documents are labelled, but sentences offend.  Each sentence gets a probability from the
terms that it holds, a document is toxic if any of its sentences is (noisy-or), and the terms'
weights are fitted so that the documents' labels come out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.batches import parts
from sparkrec.session import materialize

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
STEM_SIZES = (5, 6, 7)
MAX_TRAINING_DOCS = 20_000
MIN_EVIDENCE = 15.0

SCORE = ("struct<score: double, "
         "sentences: array<struct<start: bigint, end: bigint, score: double>>>")


def terms_of(word: str) -> list[str]:
    """A lower-case word and its first letters, marked by a star."""
    return [word, *[word[:n] + "*" for n in STEM_SIZES if len(word) >= n]]


def sentence_hits(text: str | None, lexicon: dict[str, int]) -> list[tuple[int, int, list[int]]]:
    """Start, end and lexicon terms of each sentence that holds any."""
    lowered = (text or "").lower()
    marked = {w for w in set(WORD.findall(lowered)) if any(t in lexicon for t in terms_of(w))}
    if not marked:
        return []
    found = []
    for match in SENTENCE.finditer(text):
        own = marked.intersection(WORD.findall(match[0].lower()))
        if own:
            hits = {lexicon[t] for w in own for t in terms_of(w) if t in lexicon}
            found.append((*match.span(), sorted(hits)))
    return found


def sample_labels(labels: DataFrame, most: int = MAX_TRAINING_DOCS) -> DataFrame:
    """About ``most`` rows of ``labels`` (``doc_id``, ``toxic``), or all if there are fewer.

    The choice goes by hash of ``doc_id``.  Rows without a label are left out.
    """
    labels = labels.where("toxic IS NOT NULL")
    share = min(1.0, most / max(1, labels.count()))
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))


def _lexicon(sample: DataFrame) -> list[str]:
    """Terms that are commoner in toxic documents than chance explains (likelihood ratio)."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            found = [sorted({t for w in set(WORD.findall((x or "").lower())) for t in terms_of(w)})
                     for x in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(found, pa.list_(pa.string()))], names=["toxic", "terms"])

    total = sample.agg(F.sum("toxic"), F.count("*")).first()
    toxic, everything = float(total[0] or 0), float(total[1])
    if not 0 < toxic < everything:
        return []
    share = toxic / everything
    counts = sample.mapInArrow(terms, "toxic long, terms array<string>") \
        .select("toxic", F.explode("terms").alias("term")) \
        .groupBy("term").agg(F.sum("toxic").alias("k"), F.count("*").alias("n")) \
        .where(f"k >= 2 AND k > {share} * n")
    ratio = F.expr(f"2 * (k * ln(k / (n * {share})) + "
                   f"if(n > k, (n - k) * ln((n - k) / (n * {1 - share})), 0))")
    return sorted(r.term for r in counts.where(ratio >= MIN_EVIDENCE).select("term").collect())


def fit_toxicity(labelled: DataFrame) -> dict[str, float]:
    """Weights of telling terms, learned from ``labelled`` (``text``, ``toxic`` 0 or 1).

    The sentences with such a term are gathered to fit the weights, so bound the rows first, by
    ``sample_labels``.  The weight under the empty term is the bias of a sentence.  Rows without
    a label are left out.  Without both labels there is nothing to learn and no term.
    """
    sample = materialize(labelled.where("toxic IS NOT NULL").select(
        F.col("toxic").cast("long"), F.col("text").cast("string")), "labelled")
    names = _lexicon(sample)
    lexicon = {t: i for i, t in enumerate(names)}

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            rows = [[h for _, _, h in sentence_hits(x, lexicon)] for x in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(rows, pa.list_(pa.list_(pa.int32())))],
                names=["toxic", "hits"])

    if not names:
        return {}
    rows = sample.mapInArrow(hits, "toxic long, hits array<array<int>>") \
        .where(F.size("hits") > 0).collect()
    weights, bias = _fit(rows, len(names))
    return {"": bias} | {t: float(w) for t, w in zip(names, weights)}


def _fit(rows: list, n_terms: int, steps: int = 400, rate: float = 0.1,
         penalty: float = 0.05) -> tuple[np.ndarray, float]:
    """Minimize the noisy-or log loss of documents by gradient descent with moments.

    No term makes a sentence cleaner, so weights stay at 0 or above.
    """
    label = np.array([r.toxic for r in rows], float)
    doc = np.array([d for d, r in enumerate(rows) for _ in r.hits])
    sentence = np.array([s for s, h in enumerate(h for r in rows for h in r.hits) for _ in h])
    term = np.array([t for r in rows for h in r.hits for t in h])
    prior = np.append(np.zeros(n_terms), -2.0)
    theta = prior + np.append(np.ones(n_terms), 0.0)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(sentence, theta[term], len(doc))
        clean = np.bincount(doc, np.logaddexp(0, z), len(rows))
        slope = 1 - label / np.maximum(-np.expm1(-clean), 1e-9)
        by_sentence = slope[doc] / (1 + np.exp(-z))
        grad = np.append(np.bincount(term, by_sentence[sentence], n_terms), by_sentence.sum())
        grad += penalty * (theta - prior)
        mean = 0.9 * mean + 0.1 * grad
        square = 0.99 * square + 0.01 * grad ** 2
        theta = theta - rate * (mean / (1 - 0.9 ** step)) \
            / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        theta[:-1] = np.maximum(theta[:-1], 0)
    return theta[:-1], float(theta[-1])


def toxicity_scorer(weights: dict[str, float]):
    """A column function: the toxicity ``score`` of a text and its offending ``sentences``.

    ``score`` is the probability that any sentence is toxic.  Sentences are code-point spans of
    the text with a score of their own; those without a known term are clean and left out.
    Null and empty texts score 0.
    """
    names = [t for t in weights if t]
    lexicon = {t: i for i, t in enumerate(names)}
    values = np.array([weights[t] for t in names])
    bias = weights.get("", 0.0)

    @F.arrow_udf(SCORE)
    def score(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            own = [{"start": a, "end": b, "score": float(1 / (1 + np.exp(-bias - values[h].sum())))}
                   for a, b, h in sentence_hits(text.as_py(), lexicon)]
            total = 1 - math.prod(1 - s["score"] for s in own)
            rows.append({"score": total, "sentences": own})
        span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
        return pa.array(rows, pa.struct([("score", pa.float64()), ("sentences", pa.list_(span))]))

    return score
