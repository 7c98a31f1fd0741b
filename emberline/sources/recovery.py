"""Rejected CSV files loaded after all, by matching their columns by name.

A header name stands for the column of that name in lower case with spaces as
underscores.  A file can be recovered when its header names the key column and
no column twice.  Missing columns become null and unknown ones are dropped;
both are reported per file.

A run's report is written last, and a run that stopped before it is repeated
under the same number, so each file is loaded exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.sources.ingest import BROKEN, IngestPaths, parsed_records, read_records, read_rejected, write_records
from emberline.sources.tables import Scratch, list_dir, path_exists
from emberline.spec import INCIDENTS, FeedSpec

REPORT = "file_name string, recovered boolean, missing array<string>, dropped array<string>"


def read_recovered(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Per rejected file whether it was recovered, and which columns it lacked or had besides."""
    none = spark.createDataFrame([], REPORT)
    folder = f"{paths.rejected}-recovered"
    return spark.read.schema(REPORT).parquet(folder).select(none.columns) if path_exists(spark, folder) else none


def recover_drifted_files(spark: SparkSession, paths: IngestPaths, spec: FeedSpec = INCIDENTS) -> None:
    """Load the rejected files that no earlier run has judged."""
    report = f"{paths.rejected}-recovered"
    run = len([n for n, _, _ in list_dir(spark, report) if n.startswith("run=")]) if path_exists(spark, report) else 0
    scratch = Scratch(spark, "recovery")
    columns = F.transform("header", lambda x: F.replace(F.lower(x), F.lit(" "), F.lit("_")))
    judged = scratch.store(
        read_rejected(spark, paths).join(read_recovered(spark, paths), "file_name", "left_anti")
        .select("file_name", "file_path", F.coalesce(columns, F.array().cast("array<string>")).alias("columns"))
        .withColumn("recovered", F.array_contains("columns", spec.key) & (F.size(F.array_distinct("columns")) == F.size("columns"))))
    # One row per distinct header; the paths go to the reader, which lists its files on Spark's driver anyway.
    shapes = judged.where("recovered").groupBy("columns").agg(F.sort_array(F.collect_list("file_path")).alias("files")).orderBy("columns").collect()
    for number, (names, files) in enumerate(shapes):
        places = [f"_c{i}" for i in range(len(names))]
        parsed = parsed_records(read_records(spark, files, places, spec), places, [""] * len(places), spec, scratch)
        place = dict(zip(names, places, strict=True))
        named = [F.col(place[c]).alias(c) if c in place else F.lit(None).cast("string").alias(c) for c in spec.raw_columns]
        write_records(parsed.select(spec.file_column, spec.line_column, BROKEN, *named), paths, f"recovered-{run}-{number}", spec)
    known = F.lit(list(spec.raw_columns))
    judged.select("file_name", "recovered", F.array_sort(F.array_except(known, "columns")).alias("missing"),
                  F.array_sort(F.array_except("columns", known)).alias("dropped")) \
        .write.mode("overwrite").parquet(f"{report}/run={run}")
    scratch.drop_all()
