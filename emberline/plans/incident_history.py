"""Every version of each incident, with the files between which it was current.

Versions that have ended never change again: they are appended under the file
that ended them.  The current ones lie in buckets by id.  Folding in a file
reads and rewrites only the buckets of its ids, closes the versions whose
content it changed and adds the new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.operators.conform import conform_schema
from emberline.operators.dedup import keep_latest
from emberline.operators.history import per_file_versions, version_columns
from emberline.operators.upsert import upsert
from emberline.sources.buckets import BucketedTable, RunLog
from emberline.sources.tables import Scratch, path_exists
from emberline.spec import INCIDENTS, FeedSpec


def incident_versions(typed: DataFrame, spec: FeedSpec = INCIDENTS) -> DataFrame:
    """All versions from all typed rows: a file begins one when it changes the content of the id's kept row."""
    order = Window.partitionBy(spec.key).orderBy(spec.file_column)
    changed = per_file_versions(typed, spec).where(F.col("prev_file").isNull() | ~F.col("prev").eqNullSafe(F.col("_version")))
    content = [F.col(f"_version.{c}") for c in version_columns(typed, spec) if c != spec.key]
    return changed.select(spec.key, F.row_number().over(order).alias("version"), F.col(spec.file_column).alias("from_file"),
                          F.lead(spec.file_column).over(order).alias("until_file"), *content)


class IncidentHistory:
    """The stored history under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str, spec: FeedSpec = INCIDENTS):
        self.spark, self.spec = spark, spec
        self.current = BucketedTable(f"{state_dir}/current", spec.key)
        self.closed = f"{state_dir}/closed"
        self.log = RunLog(spark, f"{state_dir}/runs")

    def read(self) -> DataFrame | None:
        """One row per id and version; ``until_file`` is null for the current one."""
        current = self.current.read(self.spark)
        if current is None or not path_exists(self.spark, self.closed):
            return current
        return current.unionByName(self.spark.read.schema(current.schema).parquet(self.closed))

    def as_of(self, file: str) -> DataFrame:
        """The incidents as they stood after a file, read from the history alone."""
        return self.read().where((F.col("from_file") <= F.lit(file)) & (F.col("until_file").isNull() | (F.col("until_file") > F.lit(file))))

    def rebuild(self, raw: DataFrame, files: list[str]) -> None:
        """Build the history anew from the raw rows of these files."""
        scratch = Scratch(self.spark, "history")
        self.log.start(*files)
        typed = conform_schema(raw.where(F.col(self.spec.file_column).isin(files)), self.spec)
        versions = scratch.store(incident_versions(typed, self.spec))
        versions.where("until_file IS NOT NULL").hint("rebalance", "until_file").write.mode("overwrite").partitionBy("until_file").parquet(self.closed)
        self.current.replace(versions.where("until_file IS NULL"), whole=True)
        self.log.finish(*files)
        scratch.drop_all()

    def fold(self, raw: DataFrame, file: str) -> None:
        """Fold in the rows of one more file.

        A file earlier than one that is in already would begin versions before
        stored ones, and a run that stopped half-way may have lost some: the
        history is rebuilt then.
        """
        known = self.log.done | self.log.broken
        if self.log.broken or file <= max(self.log.done, default=""):
            self.rebuild(raw, sorted(known | {file}))
            return
        self.log.start(file)
        scratch = Scratch(self.spark, "history")
        spec = self.spec
        fresh = scratch.store(keep_latest(conform_schema(raw.where(F.col(spec.file_column) == F.lit(file)), spec), spec=spec))
        content = [c for c in version_columns(fresh, spec) if c != spec.key]
        new = fresh.select(F.col(spec.key).alias("_key"), F.struct(*content).alias("_new"))
        stored = self.current.read(self.spark, self.current.touched(fresh))
        if stored is None:
            stored = incident_versions(fresh, spec).limit(0)
        # Only the file's own ids are set beside their current versions; all other rows stay where they are.
        known = scratch.store(stored.join(new, F.col(spec.key) == F.col("_key")).withColumn(
            "_ends", ~F.struct(*content).eqNullSafe(F.col("_new"))))
        ended = known.where("_ends")
        ended.select(stored.columns).drop("until_file").write.mode("overwrite").parquet(f"{self.closed}/until_file={file}")
        first = new.join(known.select(spec.key), F.col(spec.key) == F.col("_key"), "left_anti").withColumn("version", F.lit(0))
        begun = scratch.store(ended.select("_key", "_new", "version").unionByName(first).select(
            F.col("_key").alias(spec.key), (F.col("version") + 1).alias("version"), F.lit(file).alias("from_file"),
            F.lit(None).cast("string").alias("until_file"), "_new.*"))
        changed = self.current.read(self.spark, self.current.touched(begun))
        self.current.replace(upsert(stored if changed is None else changed, begun, [spec.key]))
        self.log.finish(file)
        scratch.drop_all()
