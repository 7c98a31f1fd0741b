"""Full refresh of the typed incident table and of the three stored aggregates.

``silver`` is the typed table, one row per incident id; ``gold`` the three
aggregates of it.  Each refresh replaces its tables in full and stamps every
row with one timestamp taken once per run.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from emberline.operators.aggregate import measures
from emberline.operators.conform import conform_schema, conformed_key
from emberline.operators.dedup import drop_invalid_key, keep_latest
from emberline.sources.tables import publish, raw_table, scratch_path
from emberline.spec import INCIDENTS, FeedSpec

AUDIT_STAGES = ("raw", "typed", "invalid_id", "distinct_ids", "gold_time", "gold_district", "gold_battalion")


def run_timestamp() -> datetime:
    """The load stamp of a run, taken once."""
    return datetime.now(timezone.utc)


def stamp(df: DataFrame, column: str, run_ts: datetime) -> DataFrame:
    return df.withColumn(column, F.lit(run_ts).cast("timestamp"))


def build_silver(raw: DataFrame, run_ts: datetime | None = None, spec: FeedSpec = INCIDENTS,
                 strict_keys: bool = False) -> DataFrame:
    """Keep the latest raw row per id and conform it (lazy).

    With ``strict_keys`` rows whose id is missing or unreadable are dropped
    instead of being collapsed into the shared invalid key.
    """
    if strict_keys:
        spec = replace(spec, invalid_key=None)
    return _silver_of(with_typed_key(raw, spec), run_ts, spec)


def with_typed_key(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Raw rows beside their typed key, ``_key``; all other columns are typed once the latest rows are known."""
    return raw.select("*", conformed_key(spec).alias("_key"))


def _silver_of(keyed: DataFrame, run_ts: datetime | None, spec: FeedSpec) -> DataFrame:
    """The typed table of keyed raw rows.

    Only latest rows are typed, after the shuffle, so the costly part is
    spread over all tasks however few files the raw table has.
    """
    valid = drop_invalid_key(keyed, replace(spec, key="_key")) if spec.invalid_key is None else keyed
    latest = keep_latest(valid, keys=["_key"], spec=spec)
    return stamp(conform_schema(latest, spec), "silver_loaded_at", run_ts or run_timestamp())


def gold_long(silver: DataFrame) -> DataFrame:
    """The three aggregates in one scan and one shuffle, in long form.

    Grouping sets expand each row into its three groups before the partial
    aggregation, so the shuffle carries at most one row per group and task.
    """
    d = F.col("incident_date")
    keyed = silver.select(
        F.year(d).alias("incident_year"),
        F.month(d).alias("incident_month"),
        F.col("neighborhood_district").alias("district_name"),
        F.col("battalion").alias("battalion_id"),
        "estimated_property_loss",
        "estimated_contents_loss",
    )
    grouped = keyed.groupingSets(
        [["incident_year", "incident_month"], ["district_name"], ["battalion_id"]],
        "incident_year", "incident_month", "district_name", "battalion_id",
    ).agg(*measures(), F.grouping_id().alias("_gid"))
    # grouping_id bits follow the grouping columns: 1 = column not grouped.
    dimension = (
        F.when(F.col("_gid") == 3, "time").when(F.col("_gid") == 13, "district").otherwise("battalion")
    )
    return grouped.select(
        dimension.alias("dimension"),
        "incident_year",
        "incident_month",
        F.when(F.col("_gid") == 13, F.col("district_name"))
        .when(F.col("_gid") == 14, F.col("battalion_id")).alias("group_name"),
        "total_incidents",
        "total_property_loss",
        "total_contents_loss",
    )


def split_gold(long: DataFrame) -> dict[str, DataFrame]:
    """The long form as the three stored table shapes."""
    m = ["total_incidents", "total_property_loss", "total_contents_loss"]
    return {
        "month_totals": long.where("dimension = 'time'").select("incident_year", "incident_month", *m),
        "district_totals": long.where("dimension = 'district'").select(
            F.col("group_name").alias("district_name"), *m),
        "battalion_totals": long.where("dimension = 'battalion'").select(
            F.col("group_name").alias("battalion_id"), *m),
    }


@dataclass
class RefreshResult:
    silver: DataFrame
    gold_long: DataFrame
    gold: dict[str, DataFrame]
    counts: dict[str, int] = field(default_factory=dict)


def refresh_silver(raw: DataFrame, silver_dir: str, run_ts: datetime | None = None,
                   spec: FeedSpec = INCIDENTS, strict_keys: bool = False,
                   counts: dict[str, int] | None = None) -> DataFrame:
    """Rebuild and store the typed table; row counts are observed during the write."""
    if strict_keys:
        # An id that reads as the shared invalid key is then an id like any other.
        spec = replace(spec, invalid_key=None)
    obs_raw, obs_in = Observation("raw"), Observation("typed")
    keyed = with_typed_key(raw.observe(obs_raw, F.count(F.lit(1)).alias("raw")), spec).observe(
        obs_in,
        F.count(F.lit(1)).alias("typed"),
        F.count_if(F.col("_key").eqNullSafe(F.lit(spec.invalid_key))).alias("invalid_id"),
    )
    silver = _silver_of(keyed, run_ts, spec)
    obs_out = Observation("silver")
    silver = silver.observe(obs_out, F.count(F.lit(1)).alias("distinct_ids"))
    stored = publish(silver, silver_dir)
    if counts is not None:
        got = obs_in.get
        counts["raw"] = int(obs_raw.get["raw"])
        counts["typed"] = int(got["typed"])
        counts["invalid_id"] = int(got["invalid_id"])
        counts["distinct_ids"] = int(obs_out.get["distinct_ids"])
    return stored


def refresh_gold(silver: DataFrame, gold_dir: str, run_ts: datetime | None = None,
                 counts: dict[str, int] | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Rebuild and store the three aggregates of a typed table.

    The aggregates are computed once into a small long-form table; the three
    stored tables are then written from it, each replaced in full.
    """
    run_ts = run_ts or run_timestamp()
    obs = Observation("gold")
    observed = gold_long(silver).observe(
        obs, *[F.count_if(F.col("dimension") == dim).alias(dim) for dim in ("time", "district", "battalion")])
    long = publish(observed, f"{gold_dir}/long")
    if counts is not None:
        for dim, n in obs.get.items():
            counts[f"gold_{dim}"] = int(n)
    tables = {}
    for name, df in split_gold(long).items():
        tables[name] = publish(stamp(df, "gold_loaded_at", run_ts), f"{gold_dir}/{name}")
    return long, tables


def refresh_all(raw: DataFrame, out_dir: str, run_ts: datetime | None = None,
                spec: FeedSpec = INCIDENTS) -> RefreshResult:
    """Silver then gold from a raw table; gold runs only if silver was stored."""
    run_ts = run_ts or run_timestamp()
    counts: dict[str, int] = {}
    silver = refresh_silver(raw, f"{out_dir}/silver", run_ts, spec, counts=counts)
    long, tables = refresh_gold(silver, f"{out_dir}/gold", run_ts, counts=counts)
    return RefreshResult(silver, long, tables, counts)


def audit_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """Stage counts as a small table, every stage present."""
    rows = [(stage, int(counts.get(stage, 0))) for stage in AUDIT_STAGES]
    return spark.createDataFrame(rows, "stage string, row_count bigint")


# Jobs over a folder of delivered tables -------------------------------------------------


def silver_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the typed incident table from all raw rows and store it."""
    raw = raw_table(spark, tables_dir)
    return refresh_silver(raw, scratch_path(spark, "silver"))


def silver_refresh_strict_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the typed table, dropping rows whose id is missing or unreadable."""
    raw = raw_table(spark, tables_dir)
    return refresh_silver(raw, scratch_path(spark, "silver-strict"), strict_keys=True)


def conform_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row cleaned and typed."""
    return conform_schema(raw_table(spark, tables_dir))


def gold_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the typed table, then the three stored aggregates; returns them in long form."""
    raw = raw_table(spark, tables_dir)
    return refresh_all(raw, scratch_path(spark, "refresh")).gold_long


def row_count_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of each stage, observed while the refresh writes its tables."""
    raw = raw_table(spark, tables_dir)
    return audit_frame(spark, refresh_all(raw, scratch_path(spark, "audit")).counts)
