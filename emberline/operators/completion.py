"""How many incidents a recent month will have once late reports are in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.operators.conform import conformed_key
from emberline.spec import INCIDENTS, FeedSpec


def month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def utc_month(moment: Column) -> Column:
    """Month number of a timestamp in UTC, whatever the session's time zone."""
    return month_number(F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int")))


def month_completion(raw: DataFrame, silver: DataFrame, landing: DataFrame, spec: FeedSpec = INCIDENTS) -> DataFrame:
    """Per month of deliveries its incidents so far and those expected in the end (chain ladder).

    An incident arrives with the first file that holds its id.  For each delay
    in months, the growth from one month of delay to the next is measured over
    all months that are old enough, and recent months grow by what is ahead of
    them.  No deliveries give no months.
    """
    first, last = landing.agg(F.min(utc_month(F.col("delivered_at"))), F.max(utc_month(F.col("delivered_at")))).first()
    span = 0 if first is None else last - first
    arrived = raw.select(conformed_key(spec).alias(spec.key), spec.file_column).distinct() \
        .join(landing.select(spec.file_column, "delivered_at"), spec.file_column) \
        .groupBy(spec.key).agg(F.min("delivered_at").alias("delivered_at"))
    month, delay = month_number(F.col("incident_date")), utc_month(F.col("delivered_at")) - month_number(F.col("incident_date"))
    # One row per month and delay, however many incidents there are.
    counts = silver.where(F.col("incident_date").isNotNull() & (F.col(spec.key) != F.lit(spec.invalid_key))).join(arrived, spec.key) \
        .groupBy(month.alias("month"), F.greatest(delay, F.lit(0)).alias("delay")).agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("month").between(F.lit(first), F.lit(last)))
    ages = F.filter(F.sequence(F.lit(0), F.lit(span)), lambda d: (d > 0) & (d >= F.col("delay")) & (d <= last - F.col("month"))) if span else F.array().cast("array<int>")
    sums = counts.select("n", "delay", F.explode(ages).alias("age")).groupBy("age").agg(
        F.sum("n").alias("now"), F.sum(F.when(F.col("delay") < F.col("age"), F.col("n")).otherwise(0)).alias("before"))
    growth = {r.age: r.now / r.before if r.before else 1.0 for r in sums.collect()}
    factors = F.array(*[F.lit(growth.get(d, 1.0)) for d in range(1, span + 1)]).cast("array<double>")
    months = counts.groupBy("month").agg(F.sum("n").alias("reported"))
    ahead = F.slice(factors, last - F.col("month") + 1, F.greatest(F.col("month") - F.lit(first), F.lit(0))) if span else factors
    return months.select(F.floor(F.col("month") / 12).cast("int").alias("incident_year"), (F.col("month") % 12 + 1).cast("int").alias("incident_month"),
                         "reported", F.aggregate(ahead, F.col("reported").cast("double"), lambda total, f: total * f).alias("expected"))
