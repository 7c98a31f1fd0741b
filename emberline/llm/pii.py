"""Personal data in texts: known forms, and unknown ones that stand in the same contexts.

Fixed expressions find mail addresses, network addresses, card and phone
numbers.  These seeds induce lexical patterns: the two words before them, and
the words on both sides.  Patterns and the identifiers that they extract form a
graph.  In each round a pattern is trusted as far as its identifiers are, and
an identifier as far as its best pattern.  Other identifiers (words with at
least ``MIN_DIGITS`` digits) that stand in a pattern trusted in the end are
personal data too, of kind ``context``.  Everything is counted over all texts.

Defined results: a null text is empty; rows repeated with one id, or without
one, are each searched; other columns are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.llm.spans import matches
from emberline.sources.tables import Scratch, input_table


class Form(NamedTuple):
    """Matches of ``pattern`` in texts that hold ``sign``.

    Patterns start where a run of their characters does, or where the match
    before ended, so that a long run is read once.
    """

    kind: str
    pattern: str
    sign: str = ""


FORMS = (
    Form("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Form("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "."),
    Form("card", r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"),
    Form("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
)
OTHER = Form("context", r"(?<![A-Za-z0-9])(?<![A-Za-z0-9][-/.])(?=(?:[A-Za-z]++[-/.])*+[A-Za-z]*+[0-9])[A-Za-z0-9]++(?:[-/.][A-Za-z0-9]++)*+")
KINDS = [f.kind for f in (*FORMS, OTHER)]
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Characters beside an identifier in which its context words are sought.
REACH = 60
MIN_DIGITS = 5
ROUNDS = 3
#: Trust that a pattern needs; with one doubt added to its identifiers, so at least four must speak for it.
TRUSTED = 0.8


def is_valid(kind: str, hit: Column) -> Column:
    """Whether a match of a form's pattern counts."""
    digits = F.regexp_replace(hit, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": hit.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}\z"),
        "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
        "context": F.length(digits) >= MIN_DIGITS,
    }[kind]


def context_patterns(before: Column, after: Column) -> Column:
    """Hashes of the lexical patterns around an identifier."""
    def words(text: Column) -> Column:
        return F.filter(F.split(F.lower(text), r"\P{L}+"), lambda w: w != "")

    left, right = words(F.right(before, F.lit(REACH))), words(F.left(after, F.lit(REACH)))
    two = F.when(F.size(left) > 1, F.xxhash64(F.lit("before"), F.slice(left, -2, 2)))
    sides = F.when((F.size(left) > 0) & (F.size(right) > 0), F.xxhash64(F.lit("around"), F.element_at(left, -1), right[0]))
    return F.array_compact(F.array(two, sides))


def identifiers(text: Column) -> Column:
    """Array of (kind, start, end, value, patterns) of all identifiers in a text, kind being its place in ``KINDS``."""
    def of_form(number: int, form: Form) -> Column:
        valid = F.filter(matches(text, form.pattern), lambda x: is_valid(form.kind, x["hit"]))
        told = F.transform(valid, lambda x: F.struct(
            F.lit(number).alias("kind"), x["start"].alias("start"), (x["start"] + F.length(x["hit"])).alias("end"),
            F.xxhash64(F.lower(x["hit"])).alias("value"), context_patterns(x["before"], x["after"]).alias("patterns")))
        none = F.expr("CAST(array() AS array<struct<kind: int, start: int, end: int, value: bigint, patterns: array<bigint>>>)")
        return F.when(text.contains(form.sign), told).otherwise(none) if form.sign else told

    return F.concat(*[of_form(i, f) for i, f in enumerate((*FORMS, OTHER))])


def unknown_identifiers(spans: DataFrame) -> DataFrame:
    """The spans of kind ``context`` that no known form overlaps."""
    known = F.col("kind") < len(FORMS)
    def so_far(*order: Column) -> Window:
        return Window.partitionBy("row").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)

    return spans.withColumn("_end", F.max(F.when(known, F.col("end"))).over(so_far(F.col("start"), F.col("kind")))) \
        .withColumn("_next", F.min(F.when(known, F.col("start"))).over(so_far(F.col("start").desc(), F.col("kind").desc()))) \
        .where(~known & (F.coalesce("_end", "start") <= F.col("start")) & (F.coalesce("_next", "end") >= F.col("end"))) \
        .drop("_end", "_next")


def trusted_patterns(seeds: DataFrame, others: DataFrame, scratch: Scratch) -> DataFrame:
    """The hash ``pattern`` of those lexical patterns that extract personal data, judged in rounds."""
    def edges(spans: DataFrame, trust: float) -> DataFrame:
        return spans.select(F.explode("patterns").alias("pattern"), "value").distinct().withColumn("trust", F.lit(trust))

    def judged(graph: DataFrame) -> DataFrame:
        return graph.groupBy("pattern").agg((F.sum("trust") / (F.count(F.lit(1)) + 1)).alias("trust")).where(F.col("trust") >= TRUSTED)

    # A value can have a known form in one text and be part of a longer match in another.
    graph = scratch.store(edges(seeds, 1.0).unionByName(edges(others, 0.0)).groupBy("pattern", "value").agg(F.max("trust").alias("trust")))
    for _ in range(ROUNDS - 1):
        gained = graph.where("trust < 1").drop("trust").join(judged(graph), "pattern").groupBy("value").agg(F.max("trust").alias("gained"))
        before, graph = graph, scratch.store(graph.join(gained, "value", "left").select(
            "pattern", "value", F.greatest("trust", F.coalesce("gained", F.lit(0.0))).alias("trust")))
        scratch.drop(before)
    return judged(graph).select("pattern")


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``: the sorted (kind, start, end) of all personal data, kind being its place in ``KINDS``."""
    scratch = Scratch(docs.sparkSession, "personal-data")
    told = scratch.store(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                                     identifiers(F.coalesce("text", F.lit(""))).alias("found")))
    spans = told.select("row", F.inline("found"))
    others = scratch.store(unknown_identifiers(spans))
    trusted = trusted_patterns(spans.where(F.col("kind") < len(FORMS)), others, scratch)
    place = F.struct("kind", "start", "end")
    added = others.withColumn("pattern", F.explode("patterns")).join(trusted, "pattern") \
        .groupBy("row").agg(F.collect_set(place).alias("added"))
    known = F.transform(F.filter("found", lambda x: x["kind"] < len(FORMS)), lambda x: F.struct(
        x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    none = F.expr("CAST(array() AS array<struct<kind: int, start: int, end: int>>)")
    return told.join(added, "row", "left").select("doc_id", F.sort_array(F.concat(known, F.coalesce("added", none))).alias("found"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers and places of the personal data in every document."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(
            ":", F.get(F.lit(KINDS), x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")

    def number(kind: int) -> Column:
        # A second parameter of the lambda would be the element's place in the array.
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")

    numbers = [number(i).alias(f"n_{f.kind}") for i, f in enumerate(FORMS)]
    known = F.filter("found", lambda x: x["kind"] < len(FORMS))
    return personal_data(input_table(spark, tables_dir, "documents")).select(
        "doc_id", *numbers, F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
