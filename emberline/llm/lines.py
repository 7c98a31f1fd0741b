"""Boilerplate lines: lines that many sites share are removed everywhere.

For each line's hash a HyperLogLog sketch estimates on how many sites it
stands; sketches merge in the aggregation, so a line on most pages costs one
small row per task.  Where the estimate is near the threshold, the sites of the
line are counted exactly, so the decision never rests on an estimate alone.

Defined results: a null site counts as one site; a null text stays null and has
no lines; blank lines are neither counted nor removed; lines compare without
white space around them.  Rows with equal or null ids are cleaned by their own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.sources.tables import Scratch, input_table

#: Relative error that the sketches never exceed in practice: eight standard errors at 4,096 registers.
SKETCH_ERROR = 0.13


def line_hash(line: Column) -> Column:
    """Hash of a line without the white space around it; null for a blank line."""
    bare = F.regexp_replace(line, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "")
    return F.when(bare != "", F.xxhash64(bare))


def shared_lines(hashes: DataFrame, min_sites: int) -> DataFrame:
    """The ``line`` hashes that stand on at least ``min_sites`` different sites, from (site, line) rows."""
    spread = hashes.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site")).alias("sites")) \
        .where(F.col("sites") >= min_sites * (1 - SKETCH_ERROR) - 1)
    scratch = Scratch(hashes.sparkSession, "lines")
    likely = scratch.store(spread)
    near = F.col("sites") <= min_sites * (1 + SKETCH_ERROR) + 1
    counted = hashes.join(likely.where(near), "line", "left_semi").distinct() \
        .groupBy("line").agg(F.count(F.lit(1)).alias("sites")).where(F.col("sites") >= min_sites)
    return likely.where(~near).select("line").unionByName(counted.select("line"))


def without_shared_lines(docs: DataFrame, site: str = "source", min_sites: int = 5) -> DataFrame:
    """``doc_id``, ``text`` without lines found on ``min_sites`` sites or more, ``n_lines`` and ``n_removed``."""
    scratch = Scratch(docs.sparkSession, "line-hashes")
    row = F.xxhash64("doc_id", "text").alias("row")
    hashes = scratch.store(docs.select(
        row, F.coalesce(F.xxhash64(site), F.lit(0)).alias("site"),
        F.explode(F.array_distinct(F.transform(F.split("text", "\n"), line_hash))).alias("line"),
    ).where(F.col("line").isNotNull()))
    shared = scratch.store(shared_lines(hashes.select("site", "line"), min_sites))
    held = hashes.join(shared, "line").groupBy("row").agg(F.collect_set("line").alias("_shared"))
    lines = docs.select("doc_id", row, F.split("text", "\n").alias("_lines")).join(held, "row", "left")
    kept = F.filter("_lines", lambda x: ~F.coalesce(F.array_contains("_shared", line_hash(x)), F.lit(False)))
    full = F.filter("_lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return lines.withColumn("_kept", F.when(F.col("_shared").isNull(), F.col("_lines")).otherwise(kept)).select(
        "doc_id", F.array_join("_kept", "\n").alias("text"),
        F.coalesce(F.size(full), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("_lines") - F.size("_kept"), F.lit(0)).cast("long").alias("n_removed"))


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that five or more sources share."""
    return without_shared_lines(input_table(spark, tables_dir, "documents"))
