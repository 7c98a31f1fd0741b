"""Undo one faulty delivery in all stored layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.conform import conformed_key
from emberline.plans.incremental import GROUP_COLUMNS, refresh_groups, touched_groups
from emberline.plans.refresh import build_silver, gold_long
from emberline.sources.buckets import BucketedTable
from emberline.sources.tables import Scratch, publish, read_table
from emberline.spec import INCIDENTS, FeedSpec


class StoredLayers:
    """Raw table, typed table and aggregates under ``state_dir``, and the names of withdrawn files."""

    def __init__(self, spark: SparkSession, state_dir: str, spec: FeedSpec = INCIDENTS):
        self.spark, self.spec = spark, spec
        self.raw = BucketedTable(f"{state_dir}/raw", spec.file_column)
        self.silver = BucketedTable(f"{state_dir}/silver", spec.key)
        self.gold, self.withdrawn = f"{state_dir}/gold", f"{state_dir}/withdrawn"

    def load(self, raw: DataFrame) -> None:
        """Store all layers from raw rows; files withdrawn earlier stay out."""
        gone = read_table(self.spark, self.withdrawn)
        rows = raw if gone is None else raw.join(gone, self.spec.file_column, "left_anti")
        self.raw.replace(rows.select(raw.columns), whole=True)
        self.silver.replace(build_silver(self.raw.read(self.spark), spec=self.spec), whole=True)
        publish(gold_long(self.silver.read(self.spark)), self.gold)

    def withdraw(self, file: str) -> DataFrame:
        """Take out a file's rows; per id whose row came from it, whether another file's row took its place, and which.

        The withdrawal is noted first, so that a load after a stop half-way
        leaves the file out as well.
        """
        spark, spec = self.spark, self.spec
        gone = read_table(spark, self.withdrawn)
        name = spark.createDataFrame([(file,)], f"{spec.file_column} string")
        publish(name if gone is None else gone.unionByName(name).distinct(), self.withdrawn)

        scratch = Scratch(spark, "withdrawal")
        from_file = F.col(spec.file_column) == F.lit(file)
        lost = scratch.store(self.silver.read(spark).where(from_file).select(spec.key, *GROUP_COLUMNS))
        others = self.raw.read(spark).where(~from_file)
        held = others.select("*", conformed_key(spec).alias("_key")).join(lost.select(F.col(spec.key).alias("_key")), "_key", "left_semi")
        back = scratch.store(build_silver(held.select(others.columns), spec=spec))
        self.raw.without(spark, from_file, others.limit(0))
        self.silver.without(spark, from_file, back)
        refresh_groups(self.silver.read(spark), self.gold, scratch.store(touched_groups(
            reduce(DataFrame.unionByName, (t.select(GROUP_COLUMNS) for t in (lost, back))))))
        now = back.select(spec.key, F.col(spec.file_column).alias("now_file"), F.col(spec.line_column).alias("now_line"))
        return lost.join(now, spec.key, "left").select(
            F.col(spec.key).alias("id"), F.when(F.col("now_file").isNull(), "removed").otherwise("restored").alias("outcome"), "now_file", "now_line")
