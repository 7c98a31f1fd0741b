"""The typed table with values restored that strict typing gives up: ids and incident dates."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from emberline.functions.cleaning import read_date
from emberline.operators.aggregate import totals_by_month
from emberline.operators.conform import conform_schema
from emberline.operators.dedup import keep_latest
from emberline.sources.tables import publish
from emberline.spec import INCIDENTS, FeedSpec

DATE_FORMATS = ("yyyy/MM/dd", "yyyy/M/d", "yyyy-MM-dd", "MM/dd/yyyy")


def with_restored_ids(raw: DataFrame, spec: FeedSpec = INCIDENTS) -> DataFrame:
    """Typed rows with ``id_restored``.

    An id is the incident number with the exposure number as its last digit,
    so a missing or unreadable one follows from these two; where they don't
    give one, the row keeps the shared invalid key.
    """
    typed = conform_schema(raw, replace(spec, invalid_key=None))
    number, exposure = F.col("incident_number"), F.col("exposure_number")
    made = F.when((number > 0) & exposure.between(0, 9), F.try_add(F.try_multiply(number, F.lit(10).cast("bigint")), exposure))
    return typed.withColumn("id_restored", F.col(spec.key).isNull() & made.isNotNull()) \
        .withColumn(spec.key, F.coalesce(spec.key, made, F.lit(spec.invalid_key).cast("bigint")))


def restore_ids(raw: DataFrame, out_dir: str, spec: FeedSpec = INCIDENTS) -> DataFrame:
    """Store the latest row per restored id, and in ``counts`` how many rows were restored and how many stay invalid."""
    seen = Observation("ids")
    rows = with_restored_ids(raw, spec).observe(
        seen, F.count_if("id_restored").alias("restored"), F.count_if(F.col(spec.key) == spec.invalid_key).alias("invalid"))
    stored = publish(keep_latest(rows, spec=spec), f"{out_dir}/silver")
    publish(raw.sparkSession.createDataFrame([(seen.get["restored"], seen.get["invalid"])], "restored bigint, invalid bigint"), f"{out_dir}/counts")
    return stored


def recover_dates(raw: DataFrame, out_dir: str, formats: Iterable[str] = DATE_FORMATS, spec: FeedSpec = INCIDENTS) -> DataFrame:
    """Per id its incident date and the format it was read by; monthly totals with these dates are stored."""
    told = replace(spec, raw_columns=(*spec.raw_columns, "date_text"))
    latest = keep_latest(conform_schema(raw.withColumn("date_text", F.col("incident_date")), told), spec=spec)
    losses = ["estimated_property_loss", "estimated_contents_loss"]
    dated = publish(latest.withColumn("_read", read_date("date_text", formats)).select(
        spec.key, F.col("_read.date").alias("incident_date"), F.col("_read.format").alias("date_format"), *losses), f"{out_dir}/dates")
    publish(totals_by_month(dated), f"{out_dir}/month_totals")
    return dated.drop(*losses)
