"""Stored tables as Parquet folders, replaced in full without disturbing readers.

A table has room for two copies, written in turn.  New rows take the place of
the older copy, never of the one that readers open now, and count once they are
complete: the number of the run is written beside them last.  So a reader who
opened the table before a run can finish during it, a write may read the same
table, a run that fails leaves the table as it was, and storage doesn't grow.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COPIES = ("copy=a", "copy=b")
#: File in a copy that holds the number of the run that wrote it.
RUN_FILE = "_run"


def input_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the delivered Parquet tables of a folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw_table(spark: SparkSession, tables_dir: str, name: str = "incident_rows") -> DataFrame:
    """The raw incident rows of a folder."""
    return input_table(spark, tables_dir, name)


def shared_dir(spark: SparkSession) -> str:
    """The folder for intermediate tables and checkpoints that all executors see.

    It is the session's ``spark.checkpoint.dir``.  A session on a local master
    may name none and then gets a private folder; on a cluster a machine-local
    folder would lose data, so the missing setting is an error there.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="emberline-")
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder."""
    return f"{shared_dir(spark)}/emberline/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Free the shuffle files of every action inside the block as soon as it ends.

    Jobs that write their intermediate results read those tables from then
    on, never the shuffle files behind them.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


class Scratch:
    """Intermediate tables of one run, written to the shared folder.

    ``store`` writes a result and reads it back, which cuts its lineage and
    survives the loss of executors.  ``drop`` removes tables that this object
    wrote and nothing reads any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self.made: dict[int, str] = {}

    def store(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        path = scratch_path(self.spark, self.name)
        with freed_shuffles(self.spark):
            df.write.partitionBy(*(partition_by or [])).parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self.made[id(out)] = path
        return out

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            self._delete(self.made.pop(id(table)))

    def drop_all(self) -> None:
        """Remove every table that is still stored."""
        while self.made:
            self._delete(self.made.popitem()[1])

    def _delete(self, path: str) -> None:
        p, fs = _fs(self.spark, path)
        fs.delete(p, True)


def numbered(df: DataFrame) -> DataFrame:
    """Each row as the struct ``doc`` beside a number ``row`` of its own; store it before reading it twice."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("doc"), F.monotonically_increasing_id().alias("row"))


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, int, bool]]:
    """(name, length, is_file) of a folder's entries; raises when it is missing."""
    p, fs = _fs(spark, path)
    return [(s.getPath().getName(), int(s.getLen()), bool(s.isFile())) for s in fs.listStatus(p)]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file through the cluster file system."""
    p, fs = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """The text of a small UTF-8 file; empty when there is none."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return ""
    file = fs.open(p)
    try:
        return bytes(file.readAllBytes()).decode("utf-8")
    finally:
        file.close()


def complete_copies(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """The complete copies of a table by the number of their run."""
    runs = {f"{table_dir}/{copy}": read_text_file(spark, f"{table_dir}/{copy}/{RUN_FILE}") for copy in COPIES}
    # The point at the end shows that the number was written in full.
    return {int(run.removesuffix(".")): copy for copy, run in runs.items() if run.endswith(".")}


def read_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The table as the last complete run left it, or None when there is none."""
    copies = complete_copies(spark, table_dir.rstrip("/"))
    return spark.read.parquet(copies[max(copies)]) if copies else None


def publish(df: DataFrame, table_dir: str, partition_by: list[str] | None = None,
            lookup_key: str | None = None) -> DataFrame:
    """Replace a table in full; returns the stored rows.

    With ``lookup_key`` rows are stored in the order of this column, with bloom
    filters on it, so that a lookup by key reads few row groups.
    """
    spark, table_dir = df.sparkSession, table_dir.rstrip("/")
    copies = complete_copies(spark, table_dir)
    last = max(copies, default=0)
    target = next(f"{table_dir}/{c}" for c in COPIES if f"{table_dir}/{c}" != copies.get(last))
    if lookup_key:
        df = df.repartitionByRange(lookup_key).sortWithinPartitions(lookup_key)
    options = {f"parquet.bloom.filter.enabled#{lookup_key}": "true"} if lookup_key else {}
    df.write.mode("overwrite").options(**options).partitionBy(*(partition_by or [])).parquet(target)
    write_text_file(spark, f"{target}/{RUN_FILE}", f"{last + 1}.")
    return spark.read.parquet(target)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python can open a local path."""
    return path[len("file:"):] if path.startswith("file:") else path
