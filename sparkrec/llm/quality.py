"""Text quality by weak supervision: rules vote or abstain, and their votes are weighed.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.columns import let

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
CAPITALS = "[A-Z]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Each rule's share (count, per count), the share up to which it votes good, and the share from
#: which it votes bad.  Between them it abstains.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.02, 0.1),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.1, 0.3),
    "repeated_words": ("n_repeat_words", "n_words", 0.1, 0.3),
    "word_length": ("word_chars", "n_words", 6.5, 7.5),
    "capitals": ("n_capitals", "word_chars", 0.1, 0.3),
}
#: What is believed before any text is seen: the share of good texts, and how often a rule that votes
#: on a good or on a poor text calls it bad.  It weighs as much as ``BELIEF`` texts.
PRIOR, BAD_IF_GOOD, BAD_IF_POOR, BELIEF = 0.8, 0.001, 0.3, 0.1
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
          "n_capitals")


def _covered(windows: Column, size: int) -> Column:
    """Places covered by the windows of ``size`` whose hash occurs twice or more.

    ``windows`` are structs of hash and position, sorted.
    """
    def repeats(w, i):
        return ((F.get(windows, i - 1)["h"] == w["h"]) & (i > 0)) \
            | F.coalesce(F.get(windows, i + 1)["h"] == w["h"], F.lit(False))

    places = F.sort_array(F.transform(F.filter(windows, repeats), lambda w: w["at"]))
    start = F.struct(F.lit(-size).alias("last"), F.lit(0).alias("covered"))
    return F.aggregate(places, start, lambda s, at: F.struct(
        at.alias("last"), (s["covered"] + F.least(F.lit(size), at - s["last"])).alias("covered")),
        lambda s: s["covered"])


def _repeated_words(words: Column, size: int = 3) -> Column:
    """Words inside windows of ``size`` words that the text holds twice or more."""
    def windows(w):
        n = F.size(w) - size + 1
        hashes = F.slice(F.transform(w, lambda a, i: F.xxhash64(
            a, *[F.get(w, i + k) for k in range(1, size)])), 1, n)
        return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == n, 0).otherwise(
            let(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at")))),
                 lambda s: _covered(s, size))))

    return F.when(F.size(words) <= size, 0).otherwise(let(words, windows))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts of its ``text`` column that the rules need.

    Words are runs without ASCII white space.  ``n_repeat_words`` counts the words inside
    three-word windows that occur twice or more in the text; windows are compared by 64-bit
    hash.  ``n_dup_lines`` counts lines with a word that equal an earlier line.  A null text has
    no words.  Columns of the input that share a count's name are replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bare = F.btrim(text, F.lit(BLANKS))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[ \t\n\x0B\f\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    counts = let(words, lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words")))
    line_counts = let(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    found = {
        "n_words": counts["n_words"], "word_chars": counts["word_chars"],
        "n_repeat_words": counts["n_repeat_words"],
        "n_lines": line_counts["n_lines"], "n_dup_lines": line_counts["n_dup_lines"],
        "n_symbols": F.size(F.split(text, SYMBOLS)) - 1,
        "n_capitals": F.size(F.split(text, CAPITALS)) - 1,
    }
    return docs.withColumns({k: v.cast("long") for k, v in found.items()})


def votes() -> dict[str, Column]:
    """Each rule's vote on a measured text: 1 good, 0 bad, null where it abstains."""
    shares = {name: F.try_divide(F.col(part), F.col(whole))
              for name, (part, whole, _, _) in RULES.items()}
    return {name: F.when(shares[name] >= bad, 0).when(shares[name] <= good, 1)
            for name, (_, _, good, bad) in RULES.items()}


def base_failed() -> Column:
    """A text fails outright with fewer than 50 words, or if over half of them lie in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) \
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


@dataclass
class LabelModel:
    """The share of good texts, and how often each rule's votes on good and on poor texts are bad."""

    prior: float
    bad_if_good: dict[str, float]
    bad_if_poor: dict[str, float]

    def weights(self) -> tuple[float, dict[str, tuple[float, float]]]:
        """Log odds of a good text, and what each rule's bad and good vote add to them."""
        pairs = {k: (g, self.bad_if_poor[k]) for k, g in self.bad_if_good.items()}
        return math.log(self.prior / (1 - self.prior)), {
            k: (math.log(g / p), math.log((1 - g) / (1 - p))) for k, (g, p) in pairs.items()}

    def probability(self, ballots: dict[str, Column]) -> Column:
        """Posterior probability that a text is good, given its votes; an abstention adds nothing."""
        odds, weights = self.weights()
        total = F.lit(odds)
        for name, vote in ballots.items():
            bad, good = weights[name]
            total = total + F.when(vote == 0, bad).when(vote == 1, good).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_label_model(measured: DataFrame, rounds: int = 40) -> LabelModel:
    """Estimate from the rules' agreement alone how good and poor texts are voted on.

    Expectation-maximisation over the texts that do not fail outright.  Texts with equal votes count
    together: Spark counts them, and each round adds up at most 3 ** rules patterns.
    """
    names = list(RULES)
    patterns = [(r["count"], [r[k] for k in names]) for r in
                measured.where(~base_failed()).select(*[v.alias(k) for k, v in votes().items()])
                .groupBy(*names).count().collect()]
    model = LabelModel(PRIOR, dict.fromkeys(names, BAD_IF_GOOD), dict.fromkeys(names, BAD_IF_POOR))
    for _ in range(rounds):
        odds, weights = model.weights()
        good = []
        for _, ballot in patterns:
            total = odds + sum(weights[k][v] for k, v in zip(names, ballot) if v is not None)
            good.append(1 / (1 + math.exp(-total)))

        def share(rule: int, side: list[float], belief: float) -> float:
            voted = [(n * q, b[rule]) for (n, b), q in zip(patterns, side) if b[rule] is not None]
            return (sum(x for x, v in voted if v == 0) + BELIEF * belief) / (sum(x for x, _ in voted) + BELIEF)

        poor = [1 - q for q in good]
        model = LabelModel(
            (sum(n * q for (n, _), q in zip(patterns, good)) + BELIEF * PRIOR) / (sum(n for n, _ in patterns) + BELIEF),
            {k: share(i, good, BAD_IF_GOOD) for i, k in enumerate(names)},
            {k: share(i, poor, BAD_IF_POOR) for i, k in enumerate(names)})
    return model


def judge(measured: DataFrame, model: LabelModel) -> DataFrame:
    """Add ``base_failed``, ``quality`` (posterior probability of a good text) and ``kept``.

    Texts that do not fail outright are kept if they are more likely good than not.
    """
    return measured.withColumns({"base_failed": base_failed(), "quality": model.probability(votes())}) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
