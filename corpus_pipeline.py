"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has kept and returns those that go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm import corpus, near_duplicates, packing, quality, secrets, toxicity
from sparkrec.session import materialize, output_dir


def _wrapped(docs: DataFrame) -> DataFrame:
    """The whole row as ``document``, beside its text, so that no added column can clash."""
    return docs.select(F.struct("*").alias("document"), F.col("text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably toxic; null and empty texts stay."""
    score = toxicity.toxicity_scorer(corpus.learn_toxicity(docs, corpus.table(spark, sf_dir, "labels")))
    return _wrapped(docs).where(score("text")["score"] < corpus.TOXIC_FROM).select("document.*")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or voted bad by the quality rules."""
    measured = materialize(quality.measure(_wrapped(docs)).drop("text"), "measures")
    model = quality.fit_label_model(measured)
    return quality.judge(measured, model).where("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    rows = materialize(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row_id")),
                       "rows").withColumn("text", F.col("document.text"))
    kept = near_duplicates.group_near_duplicates(rows).where("row_id = component_id").select("row_id")
    return rows.join(kept, "row_id", "left_semi").select("document.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Replace every secret in the texts by a mark; all documents stay.

    ``ledger_dir`` keeps what has been scanned, so that the next run scans only new texts.
    """
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("document"), "text")
    found = secrets.join_findings(rows, secrets.update_ledger(rows, ledger_dir or output_dir(spark, "secret-ledger")))
    clean = found.withColumn("text", secrets.redact(F.col("text"), F.col("findings")))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.size("findings") > 0, F.length("text").cast("long")) \
            .otherwise(F.col("document.n_chars"))
    return clean.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack_documents(docs, corpus.vocabulary_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each is written before the next one reads it."""
    docs = corpus.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
