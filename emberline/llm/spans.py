"""Places of an expression's matches in whole texts, without user functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lengths that are added up in one go.  Sums over blocks of them follow, so that very many matches cost little more each.
BLOCK = 128


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def sums(steps: Column) -> Column:
    """The sum before each step, and at the end that of all."""
    return F.aggregate(steps, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))


def sums_before(steps: Column) -> Column:
    """The sum of the steps before each one, in blocks."""
    def joined(blocks: Column) -> Column:
        offsets = sums(F.transform(blocks, lambda x: F.element_at(x, -1)))
        return F.flatten(F.zip_with(blocks, F.slice(offsets, 1, F.size(blocks)), lambda x, offset: F.transform(
            F.slice(x, 1, F.size(x) - 1), lambda at: at + offset)))

    numbers = F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / BLOCK).cast("int"))
    return F.when(F.size(steps) > 0, bound(F.transform(numbers, lambda b: sums(F.slice(steps, b * BLOCK + 1, BLOCK))), joined)) \
        .otherwise(F.array().cast("array<int>"))


def matches(text: Column, pattern: str) -> Column:
    """Array of (start, hit, before, after): all matches in order, with the texts up to their neighbours.

    Places count code points from 0.  The pattern must not match an empty text.
    """
    def placed(parts: Column) -> Column:
        gaps, hits = parts["gaps"], parts["hits"]
        n = F.size(hits)
        before = F.slice(gaps, 1, n)
        steps = F.zip_with(before, hits, lambda gap, hit: F.length(gap) + F.length(hit))
        zipped = F.arrays_zip(sums_before(steps).alias("at"), hits.alias("hit"), before.alias("before"), F.slice(gaps, 2, F.greatest(n, F.lit(1))).alias("after"))
        return F.when(n > 0, F.transform(zipped, lambda x: F.struct(
            (x["at"] + F.length(x["before"])).alias("start"), x["hit"].alias("hit"), x["before"].alias("before"), x["after"].alias("after"))))

    found = bound(F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits")), placed)
    return F.coalesce(found, F.expr("CAST(array() AS array<struct<start: int, hit: string, before: string, after: string>>)"))
