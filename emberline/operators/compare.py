"""Differences between stored and freshly computed tables, and reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.operators.aggregate import long_form

REL_TOL = 1e-9


def doubles_differ(a: Column, b: Column, rel: float = REL_TOL) -> Column:
    """Null-safe: null equals null, NaN equals NaN, otherwise beyond ``rel`` relative."""
    both_null = a.isNull() & b.isNull()
    one_null = a.isNull() != b.isNull()
    equal = a == b  # Spark treats NaN = NaN as true
    nan_mismatch = F.isnan(a) | F.isnan(b)
    infinite = (F.abs(a) == float("inf")) | (F.abs(b) == float("inf"))
    far = F.abs(a - b) > F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
    return F.when(both_null, False).when(one_null, True).when(equal, False).when(nan_mismatch | infinite, True).otherwise(far)


def change_set(old: DataFrame, new: DataFrame, key: str = "id",
               ignore: tuple[str, ...] = ("file_name", "line_no", "silver_loaded_at")) -> DataFrame:
    """Per key in either table: insert, only_old, update (with the changed columns) or same."""
    compared = sorted(c for c in new.columns if c not in ignore and c != key and c in old.columns)
    o = old.select(key, *[F.col(c).alias(f"o_{c}") for c in compared], F.lit(True).alias("_in_old"))
    n = new.select(key, *[F.col(c).alias(f"n_{c}") for c in compared], F.lit(True).alias("_in_new"))
    joined = o.join(n, key, "full_outer")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c)) for c in compared
    ]))
    in_old, in_new = F.col("_in_old").isNotNull(), F.col("_in_new").isNotNull()
    with_changes = joined.select(key, in_old.alias("in_old"), in_new.alias("in_new"), changed.alias("cols"))
    change = (
        F.when(~F.col("in_old"), "insert")
        .when(~F.col("in_new"), "only_old")
        .when(F.size("cols") > 0, "update")
        .otherwise("same")
    )
    return with_changes.select(
        F.col(key).alias("id"), change.alias("change"),
        F.when(change == "update", F.col("cols")).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )


def stored_long(month: DataFrame, district: DataFrame, battalion: DataFrame) -> DataFrame:
    """Stored totals tables in the long form of the gold refresh."""
    m = ["total_incidents", "total_property_loss", "total_contents_loss"]
    return long_form(month.select("incident_year", "incident_month", *m),
                     district.select("district_name", *m), battalion.select("battalion_id", *m))


def restatement_diff(old_long: DataFrame, new_long: DataFrame) -> DataFrame:
    """Per dimension and key in either side: old and new totals and a status."""
    keys = ["dimension", "incident_year", "incident_month", "group_name"]
    o = old_long.select(*keys, F.col("total_incidents").alias("old_incidents"),
                        F.col("total_property_loss").alias("old_property_loss"),
                        F.col("total_contents_loss").alias("old_contents_loss"), F.lit(True).alias("_o"))
    n = new_long.select(*[F.col(k).alias(f"_n_{k}") for k in keys],
                        F.col("total_incidents").alias("new_incidents"),
                        F.col("total_property_loss").alias("new_property_loss"),
                        F.col("total_contents_loss").alias("new_contents_loss"), F.lit(True).alias("_n"))
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_n_{k}")) for k in keys])
    j = o.join(n, cond, "full_outer")
    differs = (
        ~F.col("old_incidents").eqNullSafe(F.col("new_incidents"))
        | doubles_differ(F.col("old_property_loss"), F.col("new_property_loss"))
        | doubles_differ(F.col("old_contents_loss"), F.col("new_contents_loss"))
    )
    status = (
        F.when(F.col("_o").isNull(), "added")
        .when(F.col("_n").isNull(), "emptied")
        .when(differs, "changed")
        .otherwise("same")
    )
    return j.select(
        *[F.when(F.col("_o").isNotNull(), F.col(k)).otherwise(F.col(f"_n_{k}")).alias(k) for k in keys],
        "old_incidents", "new_incidents", "old_property_loss", "new_property_loss",
        "old_contents_loss", "new_contents_loss", status.alias("status"),
    )


def _finite_sum(c: str) -> Column:
    return F.sum(F.when(~F.isnan(F.col(c)), F.col(c)))


def reconciliation(silver: DataFrame, gold_long: DataFrame) -> DataFrame:
    """Per dimension: do the stored totals account for every typed row and unit of loss?"""
    base = silver.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        _finite_sum("estimated_property_loss").alias("silver_property_loss"),
        _finite_sum("estimated_contents_loss").alias("silver_contents_loss"),
    ).withColumn("_k", F.lit(1))
    gold = gold_long.groupBy("dimension").agg(
        F.sum("total_incidents").alias("gold_incidents"),
        _finite_sum("total_property_loss").alias("gold_property_loss"),
        _finite_sum("total_contents_loss").alias("gold_contents_loss"),
    ).withColumn("_k", F.lit(1))
    j = gold.join(base, "_k")
    ok = (
        (F.col("silver_rows") == F.col("gold_incidents"))
        & ~doubles_differ(F.coalesce(F.col("silver_property_loss"), F.lit(0.0)),
                          F.coalesce(F.col("gold_property_loss"), F.lit(0.0)))
        & ~doubles_differ(F.coalesce(F.col("silver_contents_loss"), F.lit(0.0)),
                          F.coalesce(F.col("gold_contents_loss"), F.lit(0.0)))
    )
    return j.select("dimension", "silver_rows", F.col("gold_incidents").cast("bigint").alias("gold_incidents"),
                    "silver_property_loss", "gold_property_loss", "silver_contents_loss",
                    "gold_contents_loss", ok.alias("ok"))
