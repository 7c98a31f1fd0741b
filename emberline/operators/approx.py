"""Sketch-based summaries and sampling for quick looks at large deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.aggregate import month_keys


def approx_distinct_ids_by_month(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per month (relative std. error ``rsd``).

    The sketches merge map-side, so a month with a third of all rows still
    sends one small sketch per task through the shuffle.
    """
    return typed.groupBy(*month_keys()).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_ids"))


def approx_loss_quantiles_by_district(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile property loss per district, rank error at most n/accuracy."""
    loss = F.col("estimated_property_loss")
    valid = silver.where(loss.isNotNull() & ~F.isnan(loss))
    q = valid.groupBy(F.col("neighborhood_district").alias("district_name")).agg(
        F.count(F.lit(1)).alias("loss_values"),
        F.percentile_approx(loss, [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("district_name", "loss_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def heavy_districts(silver: DataFrame, share: float = 0.02) -> DataFrame:
    """Districts holding at least ``share`` of all rows, with their row counts.

    Counting is a single hash aggregation with map-side combining (memory
    bounded by the distinct districts per task); the counts are exact, so the
    reported figure has no estimation error.
    """
    district = F.col("neighborhood_district")
    counts = silver.groupBy(district.alias("district_name")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total")).withColumn("_k", F.lit(1))
    named = counts.where(F.col("district_name").isNotNull()).withColumn("_k", F.lit(1))
    j = named.join(total, "_k")
    return j.where(F.col("n") >= F.lit(share) * F.col("total")).select(
        "district_name", F.col("n").cast("double").alias("approx_rows"))


def review_sample(raw: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Each row kept with probability ``fraction`` by a hash of its file, line and ``seed``.

    The sample does not depend on how the input is split or ordered.
    """
    drawn = F.pmod(F.xxhash64("file_name", "line_no", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return raw.where(drawn < fraction)
