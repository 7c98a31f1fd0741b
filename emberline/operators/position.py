"""Dense 1-based positions in a global order without a single-partition window.

Rows are range-partitioned and sorted within partitions, each row records its
partition and its index inside it, and a small table of per-partition row
counts (one row per partition) turns those into global positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.sources.tables import Scratch, shared_dir


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Append ``name``: the row's 1-based position in ``order``."""
    spark = df.sparkSession
    shared_dir(spark)  # the checkpoint below needs the shared folder
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    # The checkpoint pins partition ids and in-partition indexes, so the
    # counts below describe exactly the rows that get positions.
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    offsets = counts.select(
        "_part", "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    # One row per partition: a bounded table, broadcast by size.
    joined = ranged.join(F.broadcast(offsets), "_part")
    pos = F.coalesce(F.col("_before"), F.lit(0)) + (F.col("_row") - F.col("_first")) + 1
    return joined.withColumn(name, pos.cast("bigint")).drop("_part", "_row", "_first", "_before")


def running_total(df: DataFrame, scratch: Scratch, value: str, order: list[str],
                  by: list[str] | None = None, name: str = "before") -> DataFrame:
    """Append ``name``: the sum of ``value`` over the rows that come earlier in ``order``.

    With ``by``, sums run within each group.  Rows are dealt out by ranges of
    ``order``, so a group holding most rows is still summed by many tasks, and
    one small row per range and group carries the sums across ranges.
    """
    by = by or []
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = scratch.store(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))
    inside = Window.partitionBy("_part", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_part", *by).agg(F.sum(value).alias("_sum"))
    offsets = sums.select("_part", *by, F.coalesce(F.sum("_sum").over(across), F.lit(0)).alias("_offset"))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"o.{c}")) for c in ["_part", *by]]
    rows = ranged.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return rows.alias("r").join(offsets.alias("o"), same).select(
        *[F.col(f"r.{c}") for c in df.columns], (F.col("_inside") + F.col("_offset")).alias(name))
