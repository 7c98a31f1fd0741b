"""Lookups, previews, orderings and top-k reports over the layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.cleaning import try_bigint
from emberline.operators.position import with_position

#: Values of a list that a Parquet scan looks up one by one.
PUSHED_VALUES = 10


def smallest_keys(silver: DataFrame, n: int = 10, key: str = "id") -> DataFrame:
    """The ``n`` smallest distinct keys (top-k, no global sort)."""
    return silver.select(key).distinct().orderBy(F.col(key).asc_nulls_first()).limit(n)


def lookup_ids(silver: DataFrame, n: int = 10, extra: tuple[int, ...] = (0,), key: str = "id") -> DataFrame:
    """The lookup list: the ``n`` smallest ids plus fixed extra ids."""
    spark = silver.sparkSession
    extras = spark.createDataFrame([(int(v),) for v in extra], f"{key} bigint")
    return smallest_keys(silver, n, key).unionByName(extras).distinct()


def filter_key_in(df: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose key is in a small list of ids (semi-join, list broadcast)."""
    return df.join(F.broadcast(ids.select(key)), key, "left_semi").select(*df.columns)


def stored_rows_of(stored: DataFrame, ids: list[int], key: str = "id") -> DataFrame:
    """Rows of a stored table whose key is in a short list, found by the files' statistics and bloom filters.

    The list becomes part of the scan's filter, so row groups without any of
    the keys are not read; longer lists suit ``filter_key_in``.
    """
    # Parquet tests the values of longer lists by their range alone.
    parts = [F.col(key).isin(ids[i:i + PUSHED_VALUES]) for i in range(0, len(ids), PUSHED_VALUES)]
    return stored.where(reduce(lambda a, b: a | b, parts, F.lit(False)))


def filter_cast_key_in(raw: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """Raw rows whose text key reads as an integer in the list, so ``007`` matches 7."""
    lookup = F.broadcast(ids.select(F.col(key).alias("_key")))
    return raw.join(lookup, try_bigint(F.col(key)) == F.col("_key"), "left_semi")


def compare_layers(raw: DataFrame, silver: DataFrame, n: int = 10, key: str = "id") -> DataFrame:
    """The typed row of the ``n`` smallest ids beside every raw row they came from."""
    ids = F.broadcast(smallest_keys(silver, n, key).select(F.col(key).alias("_key")))
    typed = silver.join(ids, F.col(key) == F.col("_key"), "left_semi").select(
        F.lit("typed").alias("side"), F.col(key).alias("id"), "file_name", "line_no")
    raw_side = raw.join(ids, try_bigint(F.col(key)) == F.col("_key"), "inner").select(
        F.lit("raw").alias("side"), F.col("_key").alias("id"), "file_name", "line_no")
    return typed.unionByName(raw_side)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` whole rows."""
    return df.limit(n)


def sort_keys(raw: DataFrame, silver: DataFrame, key: str = "id") -> DataFrame:
    """Typed ids in numeric order and raw id texts in code-point order, with positions."""
    typed = with_position(silver.select(F.col(key).alias("_k")), [F.col("_k")]).select(
        F.lit("typed").alias("side"), "position", F.col("_k").cast("string").alias("id_text"))
    texts = raw.select(F.col(key).alias("id_text")).where(F.col("id_text").isNotNull()).distinct()
    raw_side = with_position(texts, [F.col("id_text")]).select(
        F.lit("raw").alias("side"), "position", "id_text")
    return typed.unionByName(raw_side)


def ranked_top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank`` (top-k, then a window over n rows)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def first_months(month_totals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest months, the undated group first."""
    order = [F.col("incident_year").asc_nulls_first(), F.col("incident_month").asc_nulls_first()]
    return ranked_top(month_totals, order, n).select(
        "rank", "incident_year", "incident_month", "total_incidents", "total_property_loss",
        "total_contents_loss")


def top_groups(gold_long: DataFrame, dimensions: tuple[str, ...] = ("district", "battalion"),
               n: int = 10) -> DataFrame:
    """Per dimension the ``n`` groups with the most incidents; ties to the smaller name, null first."""
    order = [F.col("total_incidents").desc(), F.col("group_name").asc_nulls_first()]
    out = None
    for dim in dimensions:
        part = ranked_top(gold_long.where(F.col("dimension") == dim), order, n).select(
            "dimension", "rank", "group_name", "total_incidents", "total_property_loss",
            "total_contents_loss")
        out = part if out is None else out.unionByName(part)
    return out
