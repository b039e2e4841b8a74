"""Secrets in every version of a text, by a ledger of scanned contents.

A content is named by its hash.  The ledger holds which rules, in which version, have scanned
which content and what they found.  Only pairs that it lacks are scanned, so copies, renamed
files and unchanged history cost nothing, and a changed rule rescans for itself alone.
Everything here is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.columns import chunks, let


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a Java pattern, the group that must have ``least`` characters, a text
    that every match contains (for a quick check), and a version to raise on any change."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    hint: str | None = None
    version: int = 1


#: What may stand between the lines of a key: white space, also escaped as in JSON, quotes, comment marks.
_BREAK = r"""(?:\\[nr]?|[\s"',>#*+])*+"""
#: A key from its BEGIN line over headers and base64 body to the END line.  If that is missing, the
#: body ends with its last long run, and what is left of it on the next line.
PRIVATE_KEY = (
    rf"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:{_BREAK}[A-Z][A-Za-z-]*+: [^\s\\]++)*+"
    r"""(?:[A-Za-z0-9/=\s\\"',>#*+]*+-----END [A-Z ]*PRIVATE KEY-----"""
    rf"|(?:{_BREAK}[A-Za-z0-9+/=]{{16,}}+)*+"
    rf"""(?:{_BREAK}[A-Za-z0-9+/]++(?:=++|(?=["'\\\r\n]|$)))?+)""")

RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20, hint="AKIA"),
    Rule("hex", r"[0-9a-f]{24,}", least=24),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}", hint="gh"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}", hint="xox"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", hint="eyJ"),
    Rule("private_key", PRIVATE_KEY, hint="PRIVATE KEY-----", version=2),
)

LEDGER = ("blob_id string, scanned array<string>, "
          "findings array<struct<start: long, rank: int, kind: string, end: long, rule: string>>")


def blob_id(content: Column) -> Column:
    """Name of a content; null counts as empty."""
    return F.sha2(F.coalesce(content.cast("string"), F.lit("")), 256)


def _tag(rule: Rule) -> str:
    return f"{rule.kind}@{rule.version}"


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Findings of one rule: leftmost matches that do not overlap, in code points.

    The pieces between matches and the matches themselves add up to the places of both.
    """
    pattern = F.lit(rule.pattern)
    gaps = F.split(text, rule.pattern, -1)
    matches = F.arrays_zip(
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("part"),
        F.transform(gaps, F.length).alias("gap"))
    nothing = F.array().cast("array<struct<start: long, rank: int, kind: string, end: long, rule: string>>")

    def add(state, m):
        start = state["at"] + m["gap"]
        end = start + F.coalesce(m["size"], F.lit(0))
        found = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"),
                         end.alias("end"), F.lit(_tag(rule)).alias("rule"))
        return F.struct(end.alias("at"), F.when(m["part"] >= rule.least, F.array_append(state["found"], found))
                        .otherwise(state["found"]).alias("found"))

    def length(m):
        return m["gap"] + F.coalesce(m["size"], F.lit(0))

    def located(parts, lengths):
        """Each chunk of matches is folded from the place where the chunks before it end."""
        return F.flatten(F.transform(parts, lambda part, c: F.aggregate(
            part, F.struct(F.aggregate(F.slice(lengths, 1, c), zero, lambda a, b: a + b).alias("at"),
                           nothing.alias("found")), add, lambda s: s["found"])))

    zero = F.lit(0).cast("long")
    spans = let(chunks(matches), lambda parts: let(
        F.transform(parts, lambda part: F.aggregate(part, zero, lambda at, m: at + length(m))),
        lambda lengths: located(parts, lengths)))
    hit = text.rlike(rule.pattern)
    return F.when(text.contains(rule.hint) & hit if rule.hint else hit, spans).otherwise(nothing)


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None,
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows for the contents of ``versions`` (column ``text``).

    Each distinct content is scanned once, by those ``rules`` only that ``ledger`` does not list
    for it in their present version.  Append the result to the ledger.
    """
    tags = [_tag(r) for r in rules]
    blobs = versions.select(blob_id(F.col("text")).alias("blob_id"),
                            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")) \
        .dropDuplicates(["blob_id"])
    todo = F.array(*map(F.lit, tags))
    if ledger is not None:
        seen = ledger.groupBy("blob_id").agg(F.flatten(F.collect_list("scanned")).alias("seen"))
        blobs = blobs.join(seen, "blob_id", "left")
        todo = F.array_except(todo, F.coalesce("seen", F.array().cast("array<string>")))
    blobs = blobs.withColumn("scanned", todo).where(F.size("scanned") > 0)
    found = [F.when(F.array_contains("scanned", tag), _spans(F.col("text"), rule, rank))
             .otherwise(F.array()) for rank, (tag, rule) in enumerate(zip(tags, rules))]
    return blobs.select("blob_id", "scanned", F.flatten(F.array(*found)).alias("findings"))


def join_findings(versions: DataFrame, ledger: DataFrame,
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` with their ``findings``, by start and then in the order of the rules.

    Every path and version of a content gets its findings, also repeated rows; a null text has
    none.  A column ``findings`` or ``blob_id`` of the input is replaced.
    """
    tags = [_tag(r) for r in rules]
    current = ledger.where(F.size("findings") > 0).groupBy("blob_id") \
        .agg(F.flatten(F.collect_list("findings")).alias("findings")) \
        .select("blob_id", F.sort_array(F.filter("findings", lambda f: f["rule"].isin(tags))).alias("findings"))
    return versions.drop("findings").withColumn("blob_id", blob_id(F.col("text"))) \
        .join(current, "blob_id", "left").drop("blob_id") \
        .withColumn("findings", F.coalesce("findings", F.array()))


def update_ledger(versions: DataFrame, path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger table at ``path`` lacks, append it there, and return the whole ledger.

    The table is made if it is missing.  A later run with the same path scans only new contents and
    changed rules.
    """
    spark = versions.sparkSession
    try:
        ledger = spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        ledger = None
    scan_unseen(versions, ledger, rules).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER).parquet(path)


def redact(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """``text`` with each stretch that findings cover replaced by ``mark``.

    ``findings`` are in order of their start.  A chunk of them cuts the stretch of text from where
    the chunks before it end to where it ends itself.
    """
    def span(value: Column, start: Column, end: Column) -> Column:
        return F.substring(value, (start + 1).cast("int"), (end - start).cast("int"))

    def cut(part: Column, origin: Column, stretch: Column) -> Column:
        def step(state, f):
            piece = F.concat(span(stretch, state["at"] - origin, f["start"] - origin), F.lit(mark))
            return F.struct(F.greatest(state["at"], f["end"]).alias("at"), F.when(
                f["start"] >= state["at"], F.array_append(state["parts"], piece)).otherwise(state["parts"]).alias("parts"))

        first = F.struct(origin.alias("at"), F.array().cast("array<string>").alias("parts"))
        return F.aggregate(part, first, step, lambda s: F.array_join(s["parts"], ""))

    def upto(ends: Column, count: Column) -> Column:
        return F.coalesce(F.array_max(F.slice(ends, 1, count)), F.lit(0).cast("long"))

    def whole(parts: Column, ends: Column) -> Column:
        cleaned = F.transform(parts, lambda part, c: let(upto(ends, c), lambda origin: let(
            span(text, origin, upto(ends, c + 1)), lambda stretch: cut(part, origin, stretch))))
        return F.concat(F.array_join(cleaned, ""), span(text, F.array_max(ends), F.length(text).cast("long")))

    return F.when(F.size(findings) == 0, text).otherwise(let(chunks(findings), lambda parts: let(
        F.transform(parts, lambda part: F.array_max(F.transform(part, lambda f: f["end"]))),
        lambda ends: whole(parts, ends))))
