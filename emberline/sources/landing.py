"""The landing folder: listing, header check and all-text CSV scans."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.sources.tables import list_dir, path_exists
from emberline.spec import INCIDENTS, FeedSpec

BOM = "\ufeff"


class LandingFolderError(RuntimeError):
    """The landing folder is missing or cannot be read; the stage must stop."""


def list_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file in the folder: ``file_name`` and ``size_bytes``.

    Sub-folders and hidden files (``.`` or ``_`` prefixed) are skipped.  An
    empty folder gives no rows and a warning; a missing or unreadable folder
    raises :class:`LandingFolderError`.  The listing comes from the cluster
    file system, so zero-byte files are listed too.
    """
    try:
        if not path_exists(spark, folder):
            raise LandingFolderError(f"landing folder not found: {folder}")
        entries = list_dir(spark, folder)
    except LandingFolderError:
        raise
    except Exception as exc:
        raise LandingFolderError(f"landing folder unreadable: {folder}: {exc}") from exc
    rows = [(name, size) for name, size, is_file in entries
            if is_file and not name.startswith((".", "_"))]
    if not rows:
        warnings.warn(f"landing folder is empty: {folder}", stacklevel=2)
    return spark.createDataFrame(rows, "file_name string, size_bytes bigint")


def header_names(header_line) -> Column:
    """A header line split into names after removing one leading byte-order mark."""
    line = F.col(header_line) if isinstance(header_line, str) else header_line
    return F.split(F.regexp_replace(line, f"^{BOM}", ""), ",", -1)


def canonical_names(headers: DataFrame) -> DataFrame:
    """One row, ``canonical``: the most common header (ties to the smaller text)."""
    counted = headers.where(F.col("header_line").isNotNull()).groupBy(
        F.regexp_replace("header_line", f"^{BOM}", "").alias("h")).agg(F.count(F.lit(1)).alias("n"))
    best = counted.agg(F.max_by("h", F.struct(F.col("n"), F.lit(0) - F.length("h"))).alias("h"))
    return best.select(F.split("h", ",", -1).alias("canonical"))


def check_headers(headers: DataFrame, expected: list[str] | None = None) -> DataFrame:
    """Per file: ``conforms``, and the ``missing`` and ``extra`` names, sorted.

    ``expected`` is the schema's header; when omitted the most common header
    of the files is taken.  Reordered names do not conform and list nothing.
    """
    spark = headers.sparkSession
    if expected is None:
        canon = canonical_names(headers)
    else:
        canon = spark.createDataFrame([(list(expected),)], "canonical array<string>")
    # One row: joined on a constant key, a broadcast of a single row.
    j = headers.withColumn("_k", F.lit(1)).join(F.broadcast(canon.withColumn("_k", F.lit(1))), "_k")
    names = header_names("header_line")
    missing, extra = name_differences(names, F.col("canonical"))
    return j.select("file_name", F.coalesce(names == F.col("canonical"), F.lit(False)).alias("conforms"), missing, extra)


def name_differences(names: Column, expected: Column) -> list[Column]:
    """The names of ``expected`` that a header lacks and those it has besides, both sorted; a null header lacks all."""
    empty = F.array().cast("array<string>")
    names = F.coalesce(names, empty)
    return [F.array_sort(F.array_except(expected, names)).alias("missing"), F.array_sort(F.array_except(names, expected)).alias("extra")]


def scan_csv_strings(spark: SparkSession, folder: str, csv_header: list[str],
                     spec: FeedSpec = INCIDENTS, with_file: bool = False) -> DataFrame:
    """Read a folder of CSV files with the feed's all-text schema.

    The read fails when a file's header differs from ``csv_header`` or a
    record has another number of fields, rather than shift columns.
    """
    named = T.StructType([T.StructField(name, T.StringType()) for name in csv_header])
    df = spark.read.schema(named).options(**spec.csv.reader_options(), header=True, enforceSchema=False, mode="FAILFAST").csv(folder)
    columns = [F.col(f"`{name}`").alias(c) for name, c in zip(csv_header, spec.raw_columns, strict=True)]
    return df.select(*([F.col("_metadata.file_name").alias(spec.file_column)] if with_file else []), *columns)
