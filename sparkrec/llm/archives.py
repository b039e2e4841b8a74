"""Web archives (WARC): write captures, read the records back, assemble transactions."""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = "\r\n"
RECORD_END = BREAK * 2
#: The kind of revisit that repeats an earlier payload.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

RECORDS = ("record_id string, record_type string, target_uri string, concurrent_to array<string>, "
           "refers_to string, payload_digest string, header string, block binary")


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary column in bare upper-case base32."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), BASE32_DIGITS, BASE32)


def _record(kind: str, record_id: Column, fields: list[Column], block: Column) -> Column:
    head = [F.lit(f"WARC/1.1{BREAK}WARC-Type: {kind}{BREAK}WARC-Record-ID: <"), record_id,
            F.lit(f">{BREAK}"), *fields, F.lit("Content-Length: "),
            F.octet_length(block).cast("string"), F.lit(RECORD_END)]
    return F.concat(*head, block)


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value.  Line breaks cannot enter a header."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "),
                               F.lit(BREAK)), F.lit(""))


def write_archives(captures: DataFrame, path: str, min_revisit_bytes: int = 0,
                   date: datetime | None = None) -> None:
    """Write ``captures`` (``capture_id`` long, ``url``, ``payload`` strings) as WARC files.

    ``date`` is the date of all records; without one it is the time of writing.

    Each capture is a transaction of three records: the request, the response and the metadata,
    which name the response in WARC-Concurrent-To.  Of captures with equal payloads of at least
    ``min_revisit_bytes`` bytes, the one with the largest id is a response; the others are
    revisit records that refer to it and hold no payload.  Smaller payloads are always responses.

    A null payload counts as empty.  Rows that repeat both id and payload are one capture, and
    so are those with a null id and equal payloads.  An empty table gives an archive without records;
    other columns are left out.  A payload is one row's string and stays below 2 GB.  Spark's own text writer makes the files, so
    a lost task leaves no half archive behind.  Files are compressed, one for each
    partition.
    """
    rows = captures.select(F.col("capture_id").cast("long").alias("capture_id"), F.col("url").cast("string").alias("url"),
                           F.coalesce(F.col("payload").cast("string"), F.lit("")).alias("payload")) \
        .withColumn("digest", payload_digest(F.col("payload").cast("binary")))
    shared = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest") \
        .agg(F.max("capture_id").alias("first_id"), F.count("*").alias("n")).where("n > 1") \
        .select("digest", "first_id")
    rows = rows.join(shared, "digest", "left")

    def name(key: Column) -> Column:
        return F.concat(F.lit("urn:capture:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(":"),
                        F.col("digest"))

    dated = F.lit(f"WARC-Date: {(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}{BREAK}")
    own = name(F.col("capture_id"))
    original = F.when(~F.col("capture_id").eqNullSafe(F.col("first_id")),
                      name(F.col("first_id")))
    original = F.when(F.col("first_id").isNotNull(), original)
    with_response = _field("WARC-Concurrent-To", F.concat(F.lit("<"), own, F.lit(">")))
    uri = _field("WARC-Target-URI", F.col("url"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}"
                          "Content-Length: "), F.octet_length("payload").cast("string"), F.lit(RECORD_END))
    digest = _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))
    refers = _field("WARC-Refers-To", F.concat(F.lit("<"), original, F.lit(">")))
    profile = _field("WARC-Profile", F.lit(SAME_PAYLOAD))
    request = _record("request", F.concat(own, F.lit(":request")), [dated, uri, with_response],
                      F.concat(F.lit("GET "), F.coalesce(F.regexp_replace("url", r"\s+", "%20"), F.lit("/")), F.lit(f" HTTP/1.1{RECORD_END}")))
    response = F.when(original.isNull(), _record("response", own, [dated, uri, digest], F.concat(http, F.col("payload")))) \
        .otherwise(_record("revisit", own, [dated, uri, digest, refers, profile], http))
    metadata = _record("metadata", F.concat(own, F.lit(":metadata")), [dated, uri, with_response],
                       _field("capture-id", F.col("capture_id").cast("string")))
    rows.select(F.concat_ws(RECORD_END, request, response, metadata)) \
        .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, list[str]], str, bytes]]:
    """Fields by lower-case name, the header and the block of each record of an archive file."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        header = data[at:end].decode("utf-8", "replace")
        fields: dict[str, list[str]] = {}
        for line in header.split(BREAK)[1:]:
            key, _, value = line.partition(":")
            fields.setdefault(key.strip().lower(), []).append(value.strip())
        at = end + 4 + int(fields["content-length"][0])
        yield fields, header, data[end + 4:at]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in folder ``path``, plain or gzip, one row each.

    A record's length comes from its header, so a payload may hold anything, also text that
    looks like a record.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def one(fields, key):
            return fields.get(key, [None])[0]

        def bare(value):
            return value and value.strip("<>")

        for batch in batches:
            for content in batch.column(0):
                data = content.as_buffer().to_pybytes()
                data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
                rows = [(bare(one(f, "warc-record-id")), one(f, "warc-type"), one(f, "warc-target-uri"),
                         [bare(v) for v in f.get("warc-concurrent-to", [])], bare(one(f, "warc-refers-to")),
                         one(f, "warc-payload-digest"), header, block)
                        for f, header, block in parse_records(data)]
                for i in range(0, len(rows), 1000):
                    columns = zip(*rows[i:i + 1000])
                    types = [pa.string()] * 3 + [pa.list_(pa.string())] + [pa.string()] * 3 + [pa.binary()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, types)],
                        names=[c.split()[0] for c in RECORDS.split(", ")])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORDS)


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One row per capture: structs ``response``, ``request`` and ``metadata`` (null if absent).

    Responses and revisits are captures.  A request or metadata record joins the capture that
    its WARC-Concurrent-To names; the first by record id is taken if there are several.  A
    companion of no known capture forms no row.  Repeated captures are one row.
    """
    body = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    is_capture = F.col("record_type").isin("response", "revisit")
    keyed = records.where(F.col("record_type").isin("response", "revisit", "request", "metadata")) \
        .withColumn("capture", F.explode(F.when(is_capture, F.array("record_id"))
                                         .otherwise(F.col("concurrent_to"))))
    return keyed.groupBy("capture").agg(
        F.min(F.when(is_capture, body)).alias("response"),
        F.min(F.when(F.col("record_type") == "request", body)).alias("request"),
        F.min(F.when(F.col("record_type") == "metadata", body)).alias("metadata"),
    ).where("response IS NOT NULL").drop("capture")
