"""Jobs over the tables of a corpus folder: each reads its tables whole and returns a summary."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm import alignment, archives, language, licenses, near_duplicates, packing, quality, secrets
from sparkrec.llm import shingle_join, token_ids, toxicity
from sparkrec.session import materialize, output_dir

TOXIC_FROM = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by checksum of their id, is kept from training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with its checksum."""
    packed = packing.pack_documents(table(spark, data_dir, "documents"), vocabulary_path("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "window", "step_group")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read these back and report each capture."""
    folder = output_dir(spark, "archives")
    archives.write_archives(table(spark, data_dir, "pages").selectExpr(
        "page_id AS capture_id", "url", "html AS payload"), folder)
    # Of a response, the report needs the HTTP header and not the page, which need not travel again.
    http = F.substring_index(F.col("block").cast("string"), archives.RECORD_END, 1)
    records = archives.read_records(spark, folder).withColumn("block", http).drop("header")
    captures = archives.assemble_transactions(records)

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, r"^urn:capture:(-?\d*):", 1).try_cast("long")

    return captures.select(
        page("response.record_id").alias("page_id"),
        F.regexp_extract("response.block", r"Content-Length: (\d+)", 1).cast("long").alias("payload_bytes"),
        F.substring_index("response.payload_digest", ":", -1).alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        page("response.refers_to").alias("refers_to"),
        F.col("request.target_uri").alias("url"))


def rated_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document, its probability of being good text, and whether it is kept."""
    measured = materialize(quality.measure(table(spark, data_dir, "documents"))
                           .select("doc_id", *quality.COUNTS), "measures")
    return quality.judge(measured, quality.fit_label_model(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality")


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Toxic terms, from a bounded sample of the labelled documents that are not held out.

    The sampled labels are few by construction, so they go to the documents and not the reverse.
    """
    known = toxicity.sample_labels(labels.where(~held_out()).select("doc_id", "toxic"))
    return toxicity.fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"))


def rated_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score, the verdict, and its worst sentence."""
    docs = table(spark, data_dir, "documents")
    score = toxicity.toxicity_scorer(learn_toxicity(docs, table(spark, data_dir, "labels")))
    scored = docs.select("doc_id", score("text").alias("toxicity")).select("doc_id", "toxicity.*")
    worst = F.element_at(F.sort_array(F.transform("sentences", lambda s: F.struct(
        s["score"].alias("score"), s["start"].alias("start"), s["end"].alias("end")))), -1)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        F.when(F.size("sentences") > 0, worst).alias("worst_sentence"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its group."""
    docs = table(spark, data_dir, "documents").withColumnRenamed("doc_id", "row_id")
    return near_duplicates.group_near_duplicates(docs).select(
        F.col("row_id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def found_secrets(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Counts and places of the secrets in each document.

    ``ledger_dir`` keeps what has been scanned, for the next run; without it, all texts are scanned.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    ledger = secrets.update_ledger(docs, ledger_dir or output_dir(spark, "secret-ledger"))
    found = secrets.join_findings(docs, ledger)
    base = [r.kind for r in secrets.RULES[:3]]

    def places(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(
            ":", f["kind"], f["start"], f["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(places(F.filter("findings", lambda f: f["kind"].isin(base))), 256).alias("base_sha256"),
        places(F.col("findings")).alias("spans"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's main language, learned from the documents that are not held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(~held_out()))
    return language.label_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")


def found_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and labels of each document."""
    found = licenses.scan_licenses(table(spark, data_dir, "documents"))
    starts = F.transform("phrases", lambda p: p["first_word"])
    base = F.array_sort(F.array_distinct(F.transform("phrases", lambda p: p["label"])))
    added = F.transform("detections", lambda d: d["label"])
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, added)), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["confidence"])), F.lit(0.0)).alias("score"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with checksums of its ids and of the text they decode to."""
    encoded = token_ids.encode_documents(table(spark, data_dir, "documents"),
                                         vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of distinct shingles and the smallest id of its group of similar texts."""
    docs = table(spark, data_dir, "documents").withColumnRenamed("doc_id", "row_id")
    return shingle_join.link_similar(docs).withColumnRenamed("row_id", "doc_id")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how usual its links are."""
    rated = alignment.rate_links(table(spark, data_dir, "documents"), vocabulary_path("byte_bpe_50k.json"),
                                 vocabulary_path("piece_bpe_32k.model"))
    return rated.withColumn("n_links", F.col("n_groups"))
