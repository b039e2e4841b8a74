"""License texts and notices, by ordered signature rules."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.batches import parts

#: License families: label, names as words of a text, versions (as words, so 2.0 is "2 0").
FAMILIES = (
    ("afl", "academic free", "1 1|1 2|2 0|2 1|3 0"),
    ("agpl", "gnu affero general public|affero general public|gnu agpl|agpl", "1 0|3 0|3"),
    ("apache", "apache software|apache", "1 0|1 1|2 0|2"),
    ("apsl", "apple public source", "1 0|1 1|1 2|2 0"),
    ("artistic", "artistic|perl artistic", "1 0|2 0"),
    ("boost", "boost software|bsl", "1 0"),
    ("bsd", "bsd|berkeley software distribution|new bsd|modified bsd|simplified bsd", "2 clause|3 clause|4 clause"),
    ("cc-by", "creative commons attribution|cc by", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nc", "creative commons attribution noncommercial|cc by nc", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-sa", "creative commons attribution sharealike|cc by sa", "1 0|2 0|2 5|3 0|4 0"),
    ("cc0", "creative commons zero|cc0", "1 0"),
    ("cddl", "common development and distribution|cddl", "1 0|1 1"),
    ("cecill", "cecill", "1 0|2 0|2 1"),
    ("cpl", "common public", "1 0"),
    ("ecl", "educational community", "1 0|2 0"),
    ("epl", "eclipse public|epl", "1 0|2 0"),
    ("eupl", "european union public|eupl", "1 0|1 1|1 2"),
    ("fdl", "gnu free documentation|gfdl", "1 1|1 2|1 3"),
    ("gpl", "gnu general public|general public|gnu gpl|gpl", "1 0|2 0|3 0|1|2|3"),
    ("isc", "isc|internet systems consortium", ""),
    ("lgpl", "gnu lesser general public|lesser general public|gnu library general public|gnu lgpl|lgpl", "2 0|2 1|3 0|2|3"),
    ("lppl", "latex project public", "1 0|1 1|1 2|1 3"),
    ("mit", "mit|expat|x11", ""),
    ("mpl", "mozilla public|mpl", "1 0|1 1|2 0"),
    ("ms-pl", "microsoft public", ""),
    ("odbl", "open database|open data commons open database", "1 0"),
    ("ofl", "sil open font|ofl", "1 0|1 1"),
    ("openssl", "openssl", ""),
    ("osl", "open software", "1 0|2 0|2 1|3 0"),
    ("php", "php", "3 0|3 01"),
    ("psf", "python software foundation|psf", "2"),
    ("unlicense", "the unlicense", ""),
    ("upl", "universal permissive", "1 0"),
    ("w3c", "w3c software notice and", ""),
    ("wtfpl", "do what the fuck you want to public|wtfpl", "2"),
    ("zlib", "zlib|zlib libpng", ""),
    ("zpl", "zope public", "1 1|2 0|2 1"),
)
#: Forms of a notice in order of priority: form, confidence.  {n} is a name, {v} a version.
#: "Licensed under" needs no word "license" after the name; "cc by" there is not the start of "cc by nc".
VERSIONED_FORMS = (
    (r"licensed under (?:the |an? )?(?:terms of (?:the )?)?{n} (?:licen[sc]e )?(?:version |v ?)?{v}"
     r"(?: (?:international |unported )?licen[sc]e)?", 1.0),
    (r"spdx licen[sc]e identifier {n} {v}", 1.0),
    (r"{n} licen[sc]e (?:version |v ?)?{v}", 0.9),
    (r"{n} {v} (?:international |unported )?licen[sc]e", 0.9),
    (r"licen[sc]e {n} {v}", 0.7),
)
PLAIN_FORMS = (
    (r"(?:licensed|released|distributed|available) under (?:the )?(?:terms of (?:the )?)?{n} licen[sc]e", 0.9),
    (r"spdx licen[sc]e identifier {n}", 0.9),
    (r"{n} (?:style )?licen[sc]e", 0.7),
    (r"licensed under (?:the )?(?:terms of (?:the )?)?{n}(?! (?:nc|nd|sa) )", 0.7),
)
#: Sentences of license texts that name no license: label, words.
PASSAGES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution and use in source and binary forms with or without modification"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining"),
    ("gpl", "this program is free software you can redistribute it and or modify it"),
)
#: Word runs that always count, and their labels.
PHRASES = ((b"mit license", "mit"), (b"apache license", "apache"),
           (b"general public license", "gpl"))

#: No rule matches a text without any of these.
GATES = (b" licen", b" permission ", b" redistribution ", b" software ")
WORD_BYTES = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else
                   b + 32 if 65 <= b <= 90 else 32 for b in range(256))

DETECTIONS = ("array<struct<label: string, first_word: long, end_word: long, priority: int, "
              "confidence: double>>")


@dataclass(frozen=True)
class Signature:
    """A rule: its pattern runs only on texts that hold all of its keywords."""

    label: str
    pattern: re.Pattern
    keywords: frozenset[bytes]
    priority: int
    confidence: float


def build_signatures() -> list[Signature]:
    """All rules, the most telling first: passages, then notices with a version, then without.

    Within a form, long names come first, as "lesser general public" also holds "general public".  A
    version is whole: "2" is not the start of "2 1".
    """
    families = sorted(((label, name, version) for label, names, versions in FAMILIES
                       for version in versions.split("|") for name in names.split("|")),
                      key=lambda family: -len(family[1].split()))
    families_without_versions = list(dict.fromkeys((label, name, "") for label, name, _ in families))
    found = [(label, words, words.split()[:4], 1.0) for label, words in PASSAGES]
    for forms, versioned in ((VERSIONED_FORMS, True), (PLAIN_FORMS, False)):
        for form, confidence in forms:
            for label, name, version in families if versioned else families_without_versions:
                if versioned and not version:
                    continue
                pattern = form.replace("{n}", name).replace("{v}", f"{version}(?! [0-9] )")
                number = version.replace(" clause", "-clause").replace(" ", ".")
                found.append((f"{label}-{number}" if versioned else label, pattern, name.split(), confidence))
    return [Signature(label, re.compile(f"(?<= ){pattern}(?= )".encode()),
                      frozenset(w.encode() for w in keys), rank, confidence)
            for rank, (label, pattern, keys, confidence) in enumerate(found)]


def suppress(found: list[tuple[int, int, Signature]]) -> list[tuple[int, int, Signature]]:
    """Drop each detection that lies inside one of higher priority."""
    kept, open_ = [], []
    for start, end, rule in sorted(found, key=lambda d: (d[0], -d[1], d[2].priority)):
        open_ = [d for d in open_ if d[1] > start]
        kept.append((start, end, rule))
        open_.append((start, end, rule))
        inside = [d for d in open_ if d[0] <= start and d[1] >= end]
        if min(d[2].priority for d in inside) < rule.priority:
            kept.pop()
        else:
            same = (start, end)
            kept = [d for d in kept if d[:2] != same or d[2].priority <= rule.priority]
    return kept


class Scanner:
    """Finds license notices in one text after another."""

    def __init__(self) -> None:
        self.by_keyword: dict[bytes, list[Signature]] = {}
        for rule in build_signatures():
            self.by_keyword.setdefault(max(rule.keywords, key=len), []).append(rule)

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, str]], list[dict]]:
        """Word count, places of the fixed phrases, and the detections that remain."""
        words = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
        line = b" " + b" ".join(words) + b" "
        places = []
        for phrase, label in PHRASES:
            at = line.find(b" " + phrase + b" ")
            while at >= 0:
                places.append((at, label))
                at = line.find(b" " + phrase + b" ", at + 1)
        found = []
        if any(gate in line for gate in GATES):
            present = set(words)
            for key in present & self.by_keyword.keys():
                for rule in self.by_keyword[key]:
                    if rule.keywords <= present:
                        found += [(*m.span(), rule) for m in rule.pattern.finditer(line)]
        kept = suppress(found)
        number, at, total = {}, 0, 0
        for place in sorted({p for p, _ in places} | {p - 1 for s, e, _ in kept for p in (s, e + 1)}):
            total += line.count(b" ", at, place)
            at, number[place] = place, total
        spans = [{"label": r.label, "first_word": number[s - 1], "end_word": number[e],
                  "priority": r.priority, "confidence": r.confidence} for s, e, r in kept]
        return len(words), sorted((number[p], label) for p, label in places), spans


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License notices in each row of ``docs`` (``doc_id``, ``text``).

    Words are runs of ASCII letters (lower-cased), digits and non-ASCII characters.  ``phrases``
    lists where the fixed phrases stand, ``detections`` what the signature rules find once
    overlaps are resolved: spans of words, counted from 0.  A null text is empty and has
    neither.  Repeated rows each give a row; other columns are left out.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        for part in parts(batches):
            rows = [scanner.scan(t) for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array([n for n, _, _ in rows], pa.int64()),
                pa.array([[{"first_word": p, "label": b} for p, b in found] for _, found, _ in rows],
                         pa.list_(pa.struct([("first_word", pa.int64()), ("label", pa.string())]))),
                pa.array([d for _, _, d in rows], pa.list_(pa.struct([
                    ("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()),
                    ("priority", pa.int32()), ("confidence", pa.float64())])))],
                names=["doc_id", "n_words", "phrases", "detections"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id long, n_words long, phrases array<struct<first_word: long, label: string>>, "
              f"detections {DETECTIONS}")
