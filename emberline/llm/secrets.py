"""Secrets in texts, found through a trigram inverted index.

From each rule's expression follow trigrams that every match must contain, as a
Boolean query (``trigram_query``).  Postings list the documents that hold each
of these trigrams; intersecting them leaves the candidates of a rule, and only
these are searched with the expression itself.  A rule without mandatory
trigrams searches every document.

Defined results: a null text is empty; documents with a null id are always
candidates; rows repeated with one id are each searched.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.spans import matches
from emberline.sources.tables import input_table


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    length: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("hub_token", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)

Query = list[list[frozenset[str]]]
#: Texts that a fixed part of an expression may stand for.
MOST_TEXTS = 64


def _texts(part: tuple) -> set[str] | None:
    """All texts, in lower case, that a part of a parsed expression matches; None if they aren't a short list."""
    kind, value = str(part[0]), part[1]
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "BRANCH":
        choices = [_sequence(x) for x in value[1]]
        return None if None in choices else set().union(*choices)
    if kind == "SUBPATTERN":
        return _sequence(value[3])
    if kind == "MAX_REPEAT" and value[:2] == (0, 1):
        inner = _sequence(value[2])
        return None if inner is None else inner | {""}
    return None


def _sequence(parts: Iterable[tuple]) -> set[str] | None:
    out = {""}
    for part in parts:
        own = _texts(part)
        if own is None or len(out) * len(own) > MOST_TEXTS:
            return None
        out = {a + b for a, b in product(out, own)}
    return out


def trigram_query(pattern: str) -> Query:
    """Clauses that hold for any text with a match: in each, all trigrams of one of its sets occur.

    Trigrams are in lower case.  An empty list means that the expression has
    no mandatory trigrams.
    """
    runs, now = [], {""}
    for part in re._parser.parse(pattern):
        own = _texts(part)
        if own is None or len(now) * len(own) > MOST_TEXTS:
            runs.append(now)
            now = own or {""}
        else:
            now = {a + b for a, b in product(now, own)}
    grams = [{frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in run} for run in [*runs, now]]
    return [sorted(choice, key=sorted) for choice in grams if all(choice)]


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, doc_id) for each of the given trigrams that occurs in a document, case ignored."""
    lowered = docs.select("doc_id", F.lower("text").alias("_text"))
    held = F.array_compact(F.array(*[F.when(F.contains("_text", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc_id`` and ``kinds``: the rules whose trigram query the document's postings satisfy."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for choice in q for grams in choice for t in grams})
    held = postings(docs, trigrams).groupBy("doc_id").agg(F.collect_set("trigram").alias("_held"))

    def holds(query: Query) -> Column:
        def all_of(grams: frozenset[str]) -> Column:
            return F.size(F.array_except(F.lit(sorted(grams)), "_held")) == 0

        clauses = [reduce(lambda a, b: a | b, map(all_of, choice)) for choice in query]
        return reduce(lambda a, b: a & b, clauses)

    kinds = F.array_compact(F.array(*[F.when(holds(q), F.lit(k)) for k, q in queries.items()]))
    return held.select("doc_id", kinds.alias("kinds"))


def spans_of(text: Column, rule: Rule, number: int) -> Column:
    """Array of (start, kind, end) in code points, kind being ``number``, of a rule's matches."""
    def long_enough(match: Column) -> Column:
        return F.length(F.regexp_extract(match["hit"], rule.pattern, rule.group)) >= rule.length

    return F.transform(F.filter(matches(text, rule.pattern), long_enough), lambda match: F.struct(
        match["start"].alias("start"), F.lit(number).alias("kind"),
        (match["start"] + F.length(match["hit"])).alias("end")))


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``doc_id`` and ``found``: the sorted (start, kind, end) of all secrets, kind being the rule's place."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    told = texts.join(candidates(texts, rules), "doc_id", "left")
    for i, rule in enumerate(rules):
        wanted = F.lit(True)
        if trigram_query(rule.pattern):
            wanted = F.col("doc_id").isNull() | F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False))
        told = told.withColumn(f"_found{i}", F.when(wanted, spans_of(F.col("text"), rule, i)))
    none = F.expr("CAST(array() AS array<struct<start: int, kind: int, end: int>>)")
    every = F.concat(*[F.coalesce(f"_found{i}", none) for i in range(len(rules))])
    return told.select("doc_id", F.sort_array(every).alias("found"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers and places of the secrets in every document."""
    rules = BASE_RULES + MORE_RULES
    names = F.lit([r.kind for r in rules])
    found = secret_spans(input_table(spark, tables_dir, "documents"), rules)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(
            ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")

    base = F.filter("found", lambda x: x["kind"] < len(BASE_RULES))
    return found.select(
        "doc_id", number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
