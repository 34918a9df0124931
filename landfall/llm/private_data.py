"""Personal data in texts: by its form, and by the words around it.

E-mail and IP addresses, card and phone numbers are recognised by their form.
Identifiers without such a form are found by bootstrapping.  The words just
before and after the known ones make patterns.  A pattern is trusted if most of its
places in the corpus hold known identifiers, which takes one count per pattern.  Only trusted
patterns then bring in the other words they surround, and such a word is trusted in turn if it
mostly stands in them.  The places of newly trusted words suggest further patterns.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from landfall.llm.bit_filter import filter_for, may_hold
from landfall.llm.tables import placed, read_corpus, stored, written

KINDS = ("email", "ip", "card", "phone")
FOUND_BY_CONTEXT = "identifier"

ROUNDS = 3
MIN_SEEDS = 3
"""Different known identifiers that a pattern must surround."""
TRUST = 0.5
"""Share of a pattern's places that hold known identifiers, and of a word's places in trusted patterns."""
MIN_LENGTH = 5
"""A word with a digit and so many characters needs only a trusted pattern around it."""

MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
WORD = re.compile(r"\S+")
CORE = re.compile(r"[^\W_](?:\S*[^\W_])?")
"""A word without the punctuation around it."""


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def spans_by_form(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind as in ``KINDS``, then by start; offsets count characters."""
    spans, last = [], 0
    for match in MAIL_DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in MAIL_NAME:
            start -= 1
        if start < match.start():
            spans.append(("email", start, match.end()))
            last = match.end()
    if not any(digit in text for digit in "0123456789"):
        return spans
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            spans.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        if len(match[0]) >= 13:
            digits = match[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *match.span()))
    for match in PHONE.finditer(text):
        if 9 <= sum(map(len, DIGITS.findall(match[0]))) <= 15:
            spans.append(("phone", *match.span()))
    return spans


def pair_hashes(words: list[str]) -> np.ndarray:
    """A signed hash of each pair of neighbouring words, in lower case."""
    each = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    return ((each[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ each[1:]).view(np.int64)


def _name(text: str) -> int:
    return xxh3_64_intdigest(text.lower().encode("utf-8", "replace")) - 2**63


def word_names(words: list[str]) -> np.ndarray:
    """:func:`_name` of each word without the punctuation around it."""
    return np.fromiter((_name(core[0]) if (core := CORE.search(w)) else 0 for w in words), np.int64, len(words))


def touched(starts: list[int], start: int, end: int) -> tuple[int, int]:
    """First and last of the words beginning at ``starts`` that a span touches, which begins and ends inside words."""
    return bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1


def mentions(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """Every span as hashes of itself and of the word pairs around it."""
    if not spans:
        return []
    words = [m.span() for m in WORD.finditer(text)]
    starts = [s for s, _ in words]

    def pair(first: int) -> int | None:
        if first < 0 or first + 2 > len(words):
            return None
        return int(pair_hashes([text[a:b].lower() for a, b in words[first:first + 2]])[0])

    found = []
    for _, start, end in spans:
        first, last = touched(starts, start, end)
        found.append({"name": _name(text[start:end]), "before": pair(first - 2), "after": pair(last + 1)})
    return found


def open_places(text: str, wanted: np.ndarray) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """(side, pairs, words) for each side: the ``wanted`` word pairs, and the positions of the words beside them.

    Words that a span by form touches are left out.
    """
    pairs = pair_hashes(text.lower().split())
    hits = np.flatnonzero(may_hold(wanted, pairs))
    if not len(hits):
        return
    free = np.ones(len(pairs) + 1, bool)
    if spans := spans_by_form(text):
        starts = [m.start() for m in WORD.finditer(text)]
        for _, start, end in spans:
            first, last = touched(starts, start, end)
            free[first:last + 1] = False
    for side, step in (("before", 2), ("after", -1)):
        inside = hits[(hits + step >= 0) & (hits + step < len(free))]
        inside = inside[free[inside + step]]
        yield side, pairs[inside], inside + step


def slots(text: str, wanted: np.ndarray) -> Iterator[tuple[str, int, int, int, int, bool]]:
    """(side, pair, name, start, end, code) of the words in :func:`open_places`.

    Punctuation around a word is left out; nothing may remain.  ``code`` is
    whether it has a digit and ``MIN_LENGTH`` characters.
    """
    places = list(open_places(text, wanted))
    words = [m.span() for m in WORD.finditer(text)] if places else []
    for side, pairs, at in places:
        for pair, position in zip(pairs.tolist(), at.tolist(), strict=True):
            start, end = words[position]
            while start < end and not text[start].isalnum():
                start += 1
            while start < end and not text[end - 1].isalnum():
                end -= 1
            word = text[start:end]
            yield side, pair, _name(word), start, end, len(word) >= MIN_LENGTH and bool(DIGITS.search(word))


def _scan(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document: file, row, id, spans by form, and mentions."""
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    mention_type = pa.list_(pa.struct([("name", pa.int64()), ("before", pa.int64()), ("after", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, around = [], []
            for value in batch.column(3):
                text = value.as_py() or ""
                own = spans_by_form(text)
                spans.append([{"kind": k, "start": s, "end": e} for k, s, e in own])
                around.append(mentions(text, own))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(spans, span_type),
                                              pa.array(around, mention_type)], ["file", "row", "id", "spans", "mentions"])

    kind = docs.schema[id_col].dataType.simpleString()
    return written(placed(docs, F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        scan, f"file string, row long, id {kind}, spans array<struct<kind:string,start:int,end:int>>, "
              "mentions array<struct<name:long,before:long,after:long>>"), "personal-data")


def _fill(docs: DataFrame, patterns: DataFrame, text_col: str) -> DataFrame:
    """The :func:`slots` of all ``patterns`` (side, pair): file, row, side, pair, name, start, end, code."""
    wanted = filter_for(patterns.select("pair").distinct())
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_()]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *slot) for row, text in enumerate(batch.column(2)) for slot in slots(text.as_py() or "", wanted.value)]
            owner, *columns = list(zip(*found, strict=True)) or [()] * 7
            owner = pa.array(owner, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(owner), batch.column(1).take(owner),
                 *(pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True))],
                ["file", "row", "side", "pair", "name", "start", "end", "code"])

    return written(placed(docs, F.col(text_col).alias("text")).mapInArrow(
        fill, "file string, row long, side string, pair long, name long, start int, end int, code boolean")
        .join(patterns, ["side", "pair"], "left_semi").where("start < end"), "pattern-slots")


def _count(docs: DataFrame, text_col: str, wanted: DataFrame, columns: list[str],
           keys: Callable[[str, np.ndarray], Iterable[tuple]]) -> DataFrame:
    """How often each row of ``keys`` (one tuple of ``columns``) comes up in all texts: ``columns`` and ``times``.

    ``keys`` gets a text and a filter for the hashes ``wanted``.  Each task adds up its own texts first.
    """
    table = filter_for(wanted)
    kinds = {"side": "string", "pair": "long", "name": "long", "times": "long"}
    schema = pa.schema([(c, pa.string() if kinds[c] == "string" else pa.int64()) for c in [*columns, "times"]])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(keys(text.as_py() or "", table.value))
        yield pa.RecordBatch.from_pylist([dict(zip([*columns, "times"], (*key, n), strict=True)) for key, n in seen.items()],
                                         schema)

    return (docs.select(F.col(text_col).alias("text")).mapInArrow(count, ", ".join(f"{c} {kinds[c]}" for c in schema.names))
            .groupBy(*columns).agg(F.sum("times").alias("times")))


def pattern_places(text: str, wanted: np.ndarray) -> Iterator[tuple[str, int]]:
    """(side, pair) of every place of a pattern that holds something without a known form."""
    return ((side, pair) for side, pairs, _ in open_places(text, wanted) for pair in pairs.tolist())


def name_places(text: str, wanted: np.ndarray) -> Iterator[tuple[int]]:
    """(name) of every occurrence of the words ``wanted``."""
    names = word_names(text.split())
    return ((name,) for name in names[may_hold(wanted, names)].tolist())


def name_contexts(text: str, wanted: np.ndarray) -> Iterator[tuple[str, int, int]]:
    """(side, pair, name) of the word pairs around every occurrence of the words ``wanted``."""
    names = word_names(text.split())
    at = np.flatnonzero(may_hold(wanted, names))
    if len(at):
        pairs = pair_hashes(text.lower().split())
        for side, step in (("before", -2), ("after", 1)):
            inside = at[(at + step >= 0) & (at + step < len(pairs))]
            yield from zip([side] * len(inside), pairs[inside + step].tolist(), names[inside].tolist(), strict=True)


def discover(docs: DataFrame, contexts: DataFrame, text_col: str) -> DataFrame | None:
    """Words that stand where identifiers stand: file, row, start, end; None if no pattern is trusted.

    ``contexts`` (side, pair, name) has a row for each side of a known identifier.
    """
    pattern = ["side", "pair"]
    contexts = written(contexts.groupBy(*pattern, "name").agg(F.count("*").alias("times")).withColumn("by_form", F.lit(True)),
                       "contexts")
    filled = tried = found = None
    for _ in range(ROUNDS):
        known = contexts.groupBy(*pattern).agg(
            F.count_distinct("name").alias("names"), F.sum("times").alias("known"),
            F.coalesce(F.sum(F.when(F.col("by_form"), F.col("times"))), F.lit(0)).alias("by_form")).where(F.col("names") >= MIN_SEEDS)
        fresh = written(known if tried is None else known.join(tried, pattern, "left_anti"), "patterns")
        if fresh.isEmpty():
            break
        others = _count(docs, text_col, fresh.select("pair").distinct(), pattern, pattern_places)
        places = F.col("by_form") + F.coalesce("times", F.lit(0))
        trusted = written(fresh.join(others, pattern, "left").where(F.col("known") >= TRUST * places).select(*pattern),
                          "trusted-patterns")
        if trusted.isEmpty():
            break
        tried = trusted if tried is None else tried.unionByName(trusted)
        slot = _fill(docs, trusted, text_col)
        filled = slot if filled is None else filled.unionByName(slot)

        # A code needs no more than the pattern; any other word must mostly stand in such patterns.
        words = written(filled.groupBy("name").agg(
            F.count_distinct("file", "row", "start").alias("inside"), F.max("code").alias("code")), "pattern-words")
        total = _count(docs, text_col, words.where("not code").select("name"), ["name"], name_places)
        names = written(words.join(total, "name", "left").where(F.col("code") | (F.col("inside") >= TRUST * F.col("times")))
                        .select("name"), "trusted-words")
        found = filled.join(names, "name", "left_semi").select("file", "row", "start", "end")
        new = written(names.join(contexts.select("name").distinct(), "name", "left_anti"), "new-words")
        if new.isEmpty():
            break
        around = _count(docs, text_col, new, [*pattern, "name"], name_contexts).join(new, "name", "left_semi")
        contexts = written(contexts.unionByName(around.withColumn("by_form", F.lit(False))), "contexts")
    return found


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, and ``spans`` of kind, start and end (exclusive) in characters.

    Spans by form come first, by kind as in ``KINDS`` and then by start; those
    found by context follow as ``identifier``, each a single word of any form.
    A null text counts as empty, an empty table gives an empty result, and
    repeated rows are repeated.
    """
    docs = stored(docs)
    table = _scan(docs, id_col, text_col)
    contexts = table.select(F.inline("mentions")).select("name", F.inline(F.array(
        F.struct(F.lit("before").alias("side"), F.col("before").alias("pair")),
        F.struct(F.lit("after").alias("side"), F.col("after").alias("pair"))))).where("pair is not null")
    found = discover(docs, contexts, text_col)
    if found is None:
        return table.select("id", "spans")
    more = found.groupBy("file", "row").agg(F.sort_array(F.collect_set(F.struct(
        F.lit(FOUND_BY_CONTEXT).alias("kind"), "start", "end"))).alias("more"))
    none = F.array().cast(table.schema["spans"].dataType)
    return table.join(more, ["file", "row"], "left").select("id", F.concat("spans", F.coalesce("more", none)).alias("spans"))


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, the spans, and a checksum of those found by form."""
    found = find_private_data(read_corpus(spark, folder, "documents"))
    named = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    by_form = F.filter(named, lambda s: ~s.startswith(FOUND_BY_CONTEXT))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts,
                        F.sha2(F.array_join(by_form, ",").cast("binary"), 256).alias("base_sha256"),
                        F.array_join(named, ",").alias("spans"))
