"""The text operators on small made-up rows, against brute-force versions and planted cases."""

import base64
import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sparkrec.llm import archives, corpus, digests, language, licenses, near_duplicates, quality, secrets, toxicity

DOCS = "doc_id long, text string"


def test_archives_round_trip(spark, tmp_path):
    # Made-up pages: one payload looks like a record, two are equal, two are null.
    fake = "WARC/1.1\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    pages = [(1, "http://a", fake), (2, None, "same é"), (3, "http://c\r\nX: y", "same é"),
             (4, "http://d", None), (5, "http://e", None), (5, "http://e", None), (None, None, "x")]
    rows = spark.createDataFrame(pages, "capture_id long, url string, payload string")
    archives.write_archives(rows, str(tmp_path / "warc"))
    got = archives.assemble_transactions(archives.read_records(spark, str(tmp_path / "warc"))).collect()
    kinds = {r.response.record_id.split(":")[2]: r for r in got}
    assert {k: r.response.record_type for k, r in kinds.items()} == {
        "1": "response", "2": "revisit", "3": "response", "4": "revisit", "5": "response", "": "response"}
    assert bytes(kinds["1"].response.block).decode().endswith("\r\n\r\n" + fake)
    assert kinds["2"].response.refers_to.startswith("urn:capture:3:")
    digest = base64.b32encode(hashlib.sha1("same é".encode()).digest()).decode()
    assert kinds["3"].response.payload_digest == "sha1:" + digest
    assert all(r.request and r.metadata for r in got)
    for record in archives.read_records(spark, str(tmp_path / "warc")).collect():
        assert re.search(r"WARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", record.header)
        assert ("WARC-Profile: " in record.header) == (record.record_type == "revisit")


def _brute_repeats(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_quality_measures(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(["a ", "b ", "c ", "# ", "\n", "x y ", "A\t"], k=rng.randint(0, 60)))
             for _ in range(200)] + [None, "", " \n "]
    rows = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], DOCS + ", n_words long")
    for r in quality.measure(rows).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        lines = [x for x in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_repeat_words == _brute_repeats(r.text)
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_symbols == (r.text or "").count("#")


def test_label_model_rejects_what_rules_agree_on(spark):
    good = " ".join(f"word{i}" for i in range(80))
    bad = " ".join(f"longerword{i}###" for i in range(80))
    rows = spark.createDataFrame([(i, bad if i % 5 == 0 else good) for i in range(50)], DOCS)
    measured = quality.measure(rows)
    kept = quality.judge(measured, quality.fit_label_model(measured)).select("doc_id", "kept").collect()
    assert all(r.kept == (r.doc_id % 5 != 0) for r in kept)
    assert quality.fit_label_model(measured.limit(0)).prior >= 0.5


@pytest.mark.parametrize("junk", [1, 40])
def test_label_model_rejects_rare_and_common_junk(spark, junk):
    # Made-up texts: among 200, symbols alone give the junk away, in 0.5 % of them or in 20 %.
    good = " ".join(f"word{i}" for i in range(80))
    symbols = " ".join(f"word{i}#" for i in range(80))
    rows = spark.createDataFrame([(i, symbols if i < junk else good) for i in range(200)], DOCS)
    measured = quality.measure(rows)
    model = quality.fit_label_model(measured)
    kept = quality.judge(measured, model).where("kept").select("doc_id").collect()
    assert {r.doc_id for r in kept} == set(range(junk, 200))
    # No symbols, but every other rule votes bad: long words in capitals, a third of them repeated.
    lines = [f"{'ABCDEFGH'[i % 8] * 9}{i} {'KLMNOPQR'[i % 8] * 9}{i} XXXXXXXXX{i}" for i in range(30)]
    shouted = "\n".join(lines + lines[:3] * 5)
    odd = quality.measure(spark.createDataFrame([(1, shouted)], DOCS))
    assert odd.select(*[v.alias(k) for k, v in quality.votes().items()]).first() == (1, 0, 0, 0, 0)
    verdict = quality.judge(odd, model).first()
    assert not verdict.base_failed and not verdict.kept


def test_agreement_between_rules_changes_a_verdict(spark):
    """Capitals count against a text where they go with symbols, not where they are just common."""
    counts = ", ".join(f"{c} long" for c in quality.COUNTS)

    def measured(symbols, capitals, times, chars=500):
        row = dict.fromkeys(quality.COUNTS, 0) | {
            "n_words": 100, "word_chars": chars, "n_lines": 9, "n_symbols": symbols, "n_capitals": capitals}
        return [tuple(row[c] for c in quality.COUNTS)] * times

    def verdict(*groups):
        model = quality.fit_label_model(spark.createDataFrame(sum(groups, []), counts))
        return quality.judge(spark.createDataFrame(measured(5, 300, 1), counts), model).first().kept

    assert verdict(measured(0, 0, 500), measured(0, 300, 300), measured(50, 0, 100, chars=800))
    assert not verdict(measured(0, 0, 800), measured(0, 300, 5), measured(50, 300, 100))


def test_secrets_of_long_texts_and_the_kept_ledger(spark, tmp_path):
    # Made-up credentials, in a text with thousands of them.
    text = "é ".join(f"password={i:06d} and more" for i in range(6000))
    rows = spark.createDataFrame([("a", text), ("b", "token: abcdef")], "path string, text string")
    ledger = secrets.update_ledger(rows, str(tmp_path / "ledger"))
    found = secrets.join_findings(rows, ledger)
    got = {r.path: r for r in found.withColumn("clean", secrets.redact(F.col("text"), F.col("findings"))).collect()}
    assert [(f.start, f.end) for f in got["a"].findings] == [m.span() for m in re.finditer(r"password=\d+", text)]
    assert got["a"].clean == re.sub(r"password=\d+", "[secret]", text) and got["b"].clean == "[secret]"
    more = rows.union(spark.createDataFrame([("c", "nothing")], rows.schema))
    assert secrets.update_ledger(more, str(tmp_path / "ledger")).count() == ledger.count() + 1 == 3


def test_toxicity_learns_and_locates(spark):
    # "zork" and "blarg" stand for offensive words.
    rng = random.Random(2)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu") for b in ("ra", "te", "so", "vi", "pe")]

    def text(toxic):
        lines = [" ".join(rng.choices(words, k=6)) + "." for _ in range(4)]
        if toxic:
            lines[2] = f"you {rng.choice(['zork', 'blarg'])} there."
        return " ".join(lines)

    rows = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    weights = toxicity.fit_toxicity(spark.createDataFrame(rows[:300], "text string, toxic int"))
    score = toxicity.toxicity_scorer(weights)
    test = spark.createDataFrame([*rows[300:], (None, 0), ("", 0)], "text string, toxic int")
    got = test.select("text", "toxic", score("text").alias("s")).collect()
    assert all((r.s.score >= 0.3) == bool(r.toxic) for r in got)
    spans = [r.text[r.s.sentences[0].start:r.s.sentences[0].end] for r in got if r.toxic]
    assert all("zork" in s or "blarg" in s for s in spans)
    assert toxicity.fit_toxicity(test.where("toxic = 0")) == {}


def _brute_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_bits():
    for text in [None, "", "One", "a b", "a b c d a b c", "é É x y z w " * 9]:
        assert near_duplicates.simhash(text, 3) % 2**64 == _brute_simhash(text)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_lose_no_pair(spark, distance):
    rng = random.Random(distance)
    values = [0, (1 << 64) - 1]
    for _ in range(60):
        base = rng.getrandbits(64)
        values += [base ^ sum(1 << b for b in rng.sample(range(64), k)) for k in range(distance + 2)]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    rows = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    got = {(r.a, r.b) for r in near_duplicates.links(rows, distance).collect()}
    want = {(a, b) for a in signed for b in signed
            if a < b and (a ^ b & (1 << 64) - 1 if a >= 0 and b >= 0 else (a ^ b) & (1 << 64) - 1).bit_count() <= distance}
    assert got == want


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (95, 100)]
    got = near_duplicates.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {**dict.fromkeys(range(1, 41), 0), 95: 90, 100: 90}
    assert near_duplicates.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicate_groups_of_odd_rows(spark):
    rows = spark.createDataFrame([(3, None), (2, ""), (5, "a b c"), (4, "A b  c"), (None, "a b c")],
                                 "row_id long, text string")
    got = near_duplicates.group_near_duplicates(rows).collect()
    assert sorted((r.row_id or 0, r.component_id) for r in got) == [(0, 4), (2, 2), (3, 2), (4, 4), (5, 4)]


# Made-up credentials.
ACCESS = "AKIA" + "ABCD1234" * 2
SECRET_TEXT = f"é password = 'hunter22' {ACCESS} token: abc secret=tok: abcdefgh " + "0a" * 12


def test_secrets_are_scanned_once_and_joined_to_all_paths(spark):
    first = spark.createDataFrame([("a", SECRET_TEXT), ("b", SECRET_TEXT), ("c", None), ("d", "")],
                                  "path string, text string")
    ledger = secrets.scan_unseen(first)
    assert ledger.count() == 2
    found = {r.path: [(f.kind, r.text[f.start:f.end]) for f in r.findings]
             for r in secrets.join_findings(first, ledger).collect()}
    assert found["a"] == found["b"] == [("assign", "password = 'hunter22"), ("access", ACCESS), ("hex", "0a" * 12)]
    assert found["c"] == found["d"] == []
    later = first.union(spark.createDataFrame([("e", "new text")], "path string, text string"))
    assert [r.blob_id for r in secrets.scan_unseen(later, ledger).collect()] == [hashlib.sha256(b"new text").hexdigest()]
    newer = (*secrets.RULES[:-1], secrets.Rule("private_key", "x+", version=3))
    assert {tuple(r.scanned) for r in secrets.scan_unseen(first, ledger, newer).collect()} == {("private_key@3",)}
    clean = secrets.join_findings(first, ledger).where("path = 'a'") \
        .select(secrets.redact(F.col("text"), F.col("findings"))).first()[0]
    assert clean == "é [secret]' [secret] token: abc secret=tok: abcdefgh [secret]"


def test_private_keys_are_hidden_whole(spark):
    # Made-up keys: random letters between the lines of a key file.
    rng = random.Random(5)
    lines = ["".join(rng.choices("ABCDEFGHabcdefgh0123+/", k=64)) for _ in range(20)] + ["Qz7/x+9A=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B2C3D", ""]
    whole = "\n".join([begin, *lines, end])
    texts = {
        "whole": f"Before. {whole}\nAfter it, text.",
        "headers": "Before. " + "\n".join([begin, *headers, *lines, end]) + "\nAfter it, text.",
        "windows": "Before. " + whole.replace("\n", "\r\n") + "\nAfter it, text.",
        "escaped": "Before. " + whole.replace("\n", "\\n") + "\nAfter it, text.",
        "one line": "Before. " + whole.replace("\n", " ") + "\nAfter it, text.",
        "no end": "Before. " + "\n".join([begin, *lines]) + "\nAfter it, text.",
        "two": f"Before. {begin}\n{lines[0]}\nMiddle part, text. {whole}\nAfter it, text.",
        "cut": f"Before. {begin}\n{lines[0]}\n{lines[1][:9]}",
        "long": "Before. " + "\n".join([begin, *lines[:-1] * 2000, lines[-1]]) + "\nAfter it, text.",
    }
    rows = spark.createDataFrame(list(texts.items()), "name string, text string")
    found = secrets.join_findings(rows, secrets.scan_unseen(rows))
    clean = dict(found.select("name", secrets.redact(F.col("text"), F.col("findings"))).collect())
    hidden = "Before. [secret]\nAfter it, text."
    assert clean == dict.fromkeys(texts, hidden) | {
        "two": "Before. [secret]\nMiddle part, text. [secret]\nAfter it, text.", "cut": "Before. [secret]"}


def test_languages_of_mixed_text(spark):
    english = "the quick brown fox jumps over the lazy dog and then this one thinks about other things "
    german = "der schnelle braune fuchs springt über den faulen hund und dann denkt dieser über andere dinge nach "
    greek = "η γρήγορη καφέ αλεπού πηδάει πάνω από το τεμπέλικο σκυλί "
    rows = spark.createDataFrame([(english * 5, "en"), (german * 5, "de"), (greek * 5, "el"), ("zz", None)],
                                 "text string, lang string")
    model = language.fit_languages(rows)
    docs = spark.createDataFrame([(1, english + german), (2, greek), (3, None), (4, "12 !"), (5, "über den hund")], DOCS)
    got = {r.doc_id: r for r in language.label_languages(docs, model, penalty=5.0).collect()}
    assert [got[i].lang for i in (2, 3, 4, 5)] == ["el", "und", "und", "de"]
    assert [s.lang for s in got[1].spans] == ["en", "de"]
    assert abs(got[1].spans[0].end_word - len(english.split())) <= 1


def test_best_path_equals_brute_force():
    import itertools
    scores = np.random.default_rng(0).normal(size=(9, 3)) * 3
    text = np.array([0, 0, 0, 0, 0, 2, 3, 3, 3])
    path = language.best_path(scores, text, 2.0)
    for t in (0, 2, 3):
        own = scores[text == t]

        def value(p):
            return sum(own[i, k] for i, k in enumerate(p)) - 2.0 * sum(a != b for a, b in zip(p, p[1:]))

        best = max(map(value, itertools.product(range(3), repeat=len(own))))
        assert np.isclose(value(path[text == t]), best)


def test_licenses(spark):
    docs = spark.createDataFrame([
        (1, "Licensed under the Apache License, Version 2.0 (x)"), (2, None), (3, "mit license MIT-License"),
        (4, "This is under the GNU General Public License"), (5, "nothing here")], DOCS)
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [p.first_word for p in got[3].phrases] == [0, 2] and got[3].n_words == 4
    assert [(d.label, d.first_word, d.end_word) for d in got[1].detections] == [("apache-2.0", 0, 8)]
    assert [d.label for d in got[4].detections] == ["gpl"]
    assert got[2].n_words == 0 and got[5].detections == []
    assert len(licenses.build_signatures()) > 300


@pytest.mark.parametrize(("text", "label", "confidence"), [
    ("Licensed under CC BY-NC 4.0.", "cc-by-nc-4.0", 1.0),
    ("Licensed under MPL 2.0", "mpl-2.0", 1.0),
    ("licensed under the GPL, version 3", "gpl-3", 1.0),
    ("licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "cc-by-nc-4.0", 1.0),
    ("Licensed under CC BY-NC.", "cc-by-nc", 0.7),
    ("under the CC BY-NC license", "cc-by-nc", 0.7),
    ("GNU Lesser General Public License version 2.1", "lgpl-2.1", 0.9),
    ("the GNU Lesser General Public License", "lgpl", 0.7),
    ("BSD 3-Clause License", "bsd-3-clause", 0.9),
    ("Creative Commons Attribution 4.0 International License", "cc-by-4.0", 0.9),
    ("Mozilla Public License, v. 2.0", "mpl-2.0", 0.9),
])
def test_short_license_notices(text, label, confidence):
    _, _, found = licenses.Scanner().scan(text)
    assert [(d["label"], d["confidence"]) for d in found] == [(label, confidence)]


def test_window_entropy_equals_direct_count():
    data = np.frombuffer(("abc " * 20 + "the rarest words stand out " * 5).encode(), np.uint8)
    got = digests.window_entropy(data)
    for i in range(0, len(got), 7):
        share = np.bincount(data[i:i + digests.WINDOW]) / digests.WINDOW
        entropy = -sum(p * np.log2(p) for p in share if p) / np.log2(digests.WINDOW)
        assert abs(got[i] - entropy * (digests.LEVELS - 1)) <= 1


def test_digests_tell_edits_from_other_texts(spark):
    rng = random.Random(4)

    def text():
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(400))

    one, other = text(), text()
    docs = spark.createDataFrame([(1, one), (2, one), (3, other), (4, None), (5, "hi")], DOCS)
    ranks = digests.entropy_ranks(docs)
    found = {r.doc_id: bytes(r.print) for r in digests.digest_texts(docs, ranks, {"text": "print"}).collect()}
    assert found[1] == found[2] != found[3]
    a, b, half = (digests.digest(t.encode(), ranks) for t in (one, other, one[:len(one) // 2] + other[:len(one) // 2]))
    assert digests.likeness(a, a) == 1
    assert digests.likeness(a, b) < 0.15 < 0.3 < digests.likeness(a, half) < 0.8


def test_the_archive_report_moves_no_pages(spark, tmp_path, monkeypatch):
    pages = spark.createDataFrame([(1, "http://a.example/", "x" * 5000), (2, None, None)], "page_id long, url string, html string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    seen, assemble = [], archives.assemble_transactions
    monkeypatch.setattr(archives, "assemble_transactions", lambda records: seen.append(records) or assemble(records))
    got = {r.page_id: r for r in corpus.archived_pages(spark, str(tmp_path)).collect()}
    assert (got[1].payload_bytes, got[2].payload_bytes, got[1].record_type) == (5000, 0, "response")
    assert seen[0].agg(F.max(F.octet_length("block"))).first()[0] < 1000
