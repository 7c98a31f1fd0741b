"""Incremental load of landed CSV files into the append-only raw table.

A file stream over the landing folder remembers, in its checkpoint, which
files it has already taken, so each run loads only new files: a rerun adds
nothing, an edited file is not reloaded and a copy under a new name is.

Each batch parses its files once, headers included, into an intermediate table;
a file without line breaks inside values is read in splits by many tasks.  From there the rows of files with the right header go to the raw table.  The
other files are reported as rejected, and so are files without any record.
Records with a wrong number of fields are reported as broken instead of loaded.

Output of batch ``n`` goes to the folder ``ingest_batch=n`` of each table and
is overwritten if the batch runs again, so a run that stops half-way and
restarts from its checkpoint replaces its partial output: over all runs each
file is loaded exactly once.  Keep the checkpoint and the tables together;
reset them together.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberline.sources.landing import BOM, LandingFolderError, list_landing_files, name_differences
from emberline.sources.tables import Scratch, path_exists
from emberline.spec import INCIDENTS, FeedSpec

BATCH_COLUMN = "ingest_batch"
BROKEN = "_broken"
FILES = "file_name string, conforms boolean"
LANDED = "path string, modificationTime timestamp, length long, content binary"
REJECTED = "file_name string, reason string, header array<string>, file_path string"
BROKEN_RECORDS = "file_name string, line_no bigint, record string"


@dataclass(frozen=True)
class IngestPaths:
    """Where a feed lands and where its tables are; feeds of other dialects may share the tables under other names."""

    landing: str
    raw: str
    files: str
    rejected: str
    broken: str
    checkpoint: str
    feed: str = ""

    @classmethod
    def under(cls, landing: str, root: str, feed: str = "") -> "IngestPaths":
        return cls(landing, f"{root}/raw", f"{root}/files", f"{root}/rejected", f"{root}/broken",
                   f"{root}/checkpoint{feed and '-' + feed}", feed)

    def batch(self, table: str, batch_id: int | str) -> str:
        return f"{table}/{BATCH_COLUMN}={self.feed and self.feed + '-'}{batch_id}"


def plain_name(encoded: str) -> Column:
    """A file name as it is in the folder, from the encoded form that Spark reports."""
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def record_schema(columns: list[str]) -> str:
    """All-text columns, and the text of records with another number of fields."""
    return ", ".join(f"`{c}` string" for c in [*columns, BROKEN])


def record_options(spec: FeedSpec) -> dict[str, str | bool]:
    """Reader options that keep the header as a record of its own."""
    return {**spec.csv.reader_options(), "header": False, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN}


def undivided_files(spark: SparkSession, files: list[str], spec: FeedSpec) -> set[str]:
    """The files among these, by encoded path, of which one task has to read the whole.

    They are those with a line that is not a record of its own or that the
    reader of single lines takes otherwise: a quote stays open, or it
    holds a carriage return or nothing but white space.
    """
    csv = spec.csv
    if csv.escape != csv.quote or csv.encoding.upper() != "UTF-8":
        return set(files)
    line, quote, ends = F.col("value"), re.escape(csv.quote), re.escape(csv.delimiter)
    unquoted = F.regexp_replace(F.replace(line, F.lit(csv.quote * 2), F.lit("")), f"(?<=^|{ends}){quote}[^{quote}]*+{quote}(?={ends}|$)", "")
    odd = (F.contains(line, F.lit(csv.quote)) & F.contains(unquoted, F.lit(csv.quote))) | F.contains(line, F.lit("\r")) \
        | line.rlike(r"^[\x00-\x20]+$")
    lines = spark.read.option("lineSep", "\n").text([literal_path(f) for f in files])
    return {r[0] for r in lines.where(odd).select("_metadata.file_path").distinct().collect()}


def read_records(spark: SparkSession, files: list[str], columns: list[str], spec: FeedSpec) -> DataFrame:
    """All records of CSV files, given by encoded path, with ``_metadata``; large files are split where their lines allow it."""
    whole = undivided_files(spark, files, spec) if spec.csv.multi_line else set()
    reader = spark.read.schema(record_schema(columns)).options(**record_options(spec))
    parts = [reader.option("multiLine", multi_line).csv([literal_path(f) for f in some]).select("*", "_metadata")
             for multi_line, some in ((True, [f for f in files if f in whole]), (False, [f for f in files if f not in whole])) if some]
    return reduce(DataFrame.unionAll, parts)


def parsed_records(records: DataFrame, columns: list[str], header: list[str], spec: FeedSpec, scratch: Scratch) -> DataFrame:
    """Store the records of CSV files, numbered within their file, with ``conforms``: whether the file has this header.

    ``line_no`` is the record's number; the header is 1.  Records of one split
    are contiguous and in order within a scan partition, so the splits' sizes
    (one small row each) are enough to number them.  Only these rows are sent to
    every task; the records stay where they are, however many there are.
    """
    names = [F.regexp_replace(c, f"^{BOM}", "") if i == 0 else F.col(c) for i, c in enumerate(columns)]
    is_header = reduce(lambda a, b: a & b, [n.eqNullSafe(F.lit(h)) for n, h in zip(names, header, strict=True)])
    stored = scratch.store(records.select(
        plain_name("_metadata.file_name").alias(spec.file_column), F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_row"),
        (F.col(BROKEN).isNull() & is_header).alias("_names"), *columns, BROKEN))
    splits = stored.groupBy("file_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"), F.min_by("_names", "_row").alias("_names"))
    order = Window.partitionBy("file_path").orderBy("_block")
    places = scratch.store(splits.select("file_path", "_block", "_first", F.first("_names").over(order).alias("conforms"),
                                         (F.sum("_n").over(order) - F.col("_n")).alias("_before")))
    return stored.drop("_names").join(F.broadcast(places), ["file_path", "_block"]).withColumn(
        spec.line_column, F.col("_before") + F.col("_row") - F.col("_first") + 1).drop("_block", "_row", "_before", "_first")


def write_records(records: DataFrame, paths: IngestPaths, batch_id: int | str, spec: FeedSpec) -> None:
    """Append data records to the raw table, and broken ones to the table of broken records."""
    data = records.where(F.col(spec.line_column) > 1)
    data.where(F.col(BROKEN).isNull()).select(spec.file_column, spec.line_column, *spec.raw_columns) \
        .write.mode("overwrite").parquet(paths.batch(paths.raw, batch_id))
    data.where(F.col(BROKEN).isNotNull()).select(F.col(spec.file_column).alias("file_name"), F.col(spec.line_column).alias("line_no"),
                                                 F.col(BROKEN).alias("record")) \
        .write.mode("overwrite").parquet(paths.batch(paths.broken, batch_id))


def header_of(record: list[str], spec: FeedSpec) -> Column:
    """The names in a header record, also in one with a wrong number of fields."""
    texts = F.transform(F.split(BROKEN, rf"\Q{spec.csv.delimiter}\E", -1), lambda x: F.btrim(x, F.lit(spec.csv.quote)))
    names = F.when(F.col(BROKEN).isNull(), F.transform(F.array(*record), lambda x: F.coalesce(x, F.lit("")))).otherwise(texts)
    return F.transform(names, lambda x: F.regexp_replace(x, f"^{BOM}", ""))


def load_batch(batch: DataFrame, batch_id: int, paths: IngestPaths, csv_header: list[str], spec: FeedSpec) -> None:
    """Parse the files of one batch and sort their records into the tables."""
    spark = batch.sparkSession
    scratch = Scratch(spark, "landed")
    columns = list(spec.raw_columns)
    # The paths go to the reader, which lists its files on Spark's driver anyway.
    files = sorted(r[0] for r in batch.collect())
    records = parsed_records(read_records(spark, files, columns, spec), columns, csv_header, spec, scratch)
    write_records(records.where("conforms"), paths, batch_id, spec)
    heads = records.where(F.col(spec.line_column) == 1).select(
        F.col(spec.file_column).alias("file_name"), "conforms", "file_path", header_of(columns, spec).alias("header"))
    missing, extra = name_differences(F.col("header"), F.lit(csv_header))
    told = F.concat_ws("; ", F.when(F.size(missing) > 0, F.concat(F.lit("missing: "), F.array_join(missing, ", "))),
                       F.when(F.size(extra) > 0, F.concat(F.lit("extra: "), F.array_join(extra, ", "))))
    heads.where("NOT conforms").select(
        "file_name", F.when(told == "", F.lit("columns out of order")).otherwise(told).alias("reason"), "header", "file_path") \
        .write.mode("overwrite").parquet(paths.batch(paths.rejected, batch_id))
    heads.select("file_name", "conforms").write.mode("overwrite").parquet(paths.batch(paths.files, batch_id))
    scratch.drop_all()


def ingest_new_files(spark: SparkSession, paths: IngestPaths, csv_header: list[str],
                     spec: FeedSpec = INCIDENTS, max_file_age: str = "36500d",
                     max_files_per_batch: int | None = None) -> None:
    """Load every file that landed since the last run; returns when all are loaded.

    ``max_file_age`` is raised far above Spark's default of seven days, since
    a file modified long before it landed must still be loaded.
    """
    listed = list_landing_files(spark, paths.landing)
    # A file stream that meets such a name reads files twice.
    if wrong := listed.where(F.col("file_name").rlike(r"[\[\]{}*?\\]")).first():
        raise LandingFolderError(f"rename {wrong.file_name}: its name holds signs of a search pattern")
    # The stream only tells which files are new; their content is read by the batch.
    reader = spark.readStream.format("binaryFile").schema(LANDED).option("maxFileAge", max_file_age)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    stream = reader.load(paths.landing).select("_metadata.file_path")
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: load_batch(df, bid, paths, csv_header, spec))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    report_files_without_records(listed, paths)


def report_files_without_records(listed: DataFrame, paths: IngestPaths) -> None:
    """Reject the listed files that no batch has seen, as they hold no record, not even a header."""
    spark = listed.sparkSession
    seen = _stored(spark, paths.files, FILES).select("file_name").unionByName(read_rejected(spark, paths).select("file_name"))
    silent = listed.join(seen, "file_name", "left_anti").select(
        "file_name", F.lit("no header").alias("reason"), F.lit(None).cast("array<string>").alias("header"),
        F.lit(None).cast("string").alias("file_path"))
    if not silent.isEmpty():
        silent.write.parquet(paths.batch(paths.rejected, f"empty-{uuid.uuid4().hex[:12]}"))


def literal_path(url: str) -> str:
    """A file's path for reading, from the encoded form that Spark reports; signs of a pattern stand for themselves."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(url))


def _stored(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    none = spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(none.columns) if path_exists(spark, path) else none


def raw_table_schema(spec: FeedSpec = INCIDENTS) -> StructType:
    return spec.raw_schema(with_file=True).add(spec.line_column, "long")


def read_raw(spark: SparkSession, paths: IngestPaths, spec: FeedSpec = INCIDENTS) -> DataFrame:
    """The raw table: every loaded row, ``file_name``, ``line_no`` and the raw columns."""
    return _stored(spark, paths.raw, raw_table_schema(spec)).select(spec.file_column, spec.line_column, *spec.raw_columns)


def read_rejected(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Files refused for a header that breaks the schema, with the reason and the header's names."""
    return _stored(spark, paths.rejected, REJECTED)


def read_broken(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Records that were not loaded, since their number of fields differs from the schema's."""
    return _stored(spark, paths.broken, BROKEN_RECORDS)
