"""The stages from raw documents to training sequences, on made-up rows."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_id long, findings string"


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    clean = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(40)]
    rows = [(i, t, "en", "s", len(t), 1, "f") for i, t in enumerate(clean)]
    rows += [(100, clean[0].upper(), None, None, None, None, None), (101, None, None, None, None, 1, "f"),
             (102, clean[1] + " password=hunter2222", "en", "s", 5, 1, "f")]
    # "zork" stands for an offensive word, the password is made up.
    rows += [(200 + i, f"{clean[i]} zork. {i}", "en", "s", 9, 1, "f") for i in range(2, 22)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = [(i, 0) for i in range(40)] + [(200 + i, 1) for i in range(2, 22)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        docs.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    kept = {r.doc_id: r for r in docs.collect()}
    assert not any(200 <= i for i in kept) and 101 not in kept
    assert len({0, 100} & kept.keys()) == 1 and set(range(2, 40)) <= kept.keys()
    assert "hunter" not in "".join(r.text for r in kept.values())
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept.keys()


def test_stages_take_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
