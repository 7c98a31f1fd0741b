"""Stored totals: incidents and losses by month, by district, by battalion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ("time", "district", "battalion")


def measures() -> list[Column]:
    """Row count and the two loss sums (null when a group has no loss, NaN if any is NaN)."""
    return [
        F.count(F.lit(1)).alias("total_incidents"),
        F.sum("estimated_property_loss").alias("total_property_loss"),
        F.sum("estimated_contents_loss").alias("total_contents_loss"),
    ]


def month_keys(date_col: str = "incident_date") -> list[Column]:
    d = F.col(date_col)
    return [F.year(d).alias("incident_year"), F.month(d).alias("incident_month")]


def totals_by_month(silver: DataFrame) -> DataFrame:
    """One row per year and month of ``incident_date``; undated rows form the (null, null) group."""
    return silver.groupBy(*month_keys()).agg(*measures())


def totals_by_district(silver: DataFrame) -> DataFrame:
    """One row per stored ``neighborhood_district`` value, null being one group."""
    return silver.groupBy(F.col("neighborhood_district").alias("district_name")).agg(*measures())


def totals_by_battalion(silver: DataFrame) -> DataFrame:
    """One row per stored ``battalion`` value, null being one group."""
    return silver.groupBy(F.col("battalion").alias("battalion_id")).agg(*measures())


def totals_by_month_district(silver: DataFrame) -> DataFrame:
    """Cross of the month and district groupings."""
    keys = [*month_keys(), F.col("neighborhood_district").alias("district_name")]
    return silver.groupBy(*keys).agg(*measures())


def long_form(month: DataFrame, district: DataFrame, battalion: DataFrame) -> DataFrame:
    """The three aggregates in one frame keyed by dimension and group."""
    null_int = F.lit(None).cast("int")
    null_str = F.lit(None).cast("string")
    m = ["total_incidents", "total_property_loss", "total_contents_loss"]
    return (
        month.select(F.lit("time").alias("dimension"), "incident_year", "incident_month",
                     null_str.alias("group_name"), *m)
        .unionByName(district.select(F.lit("district").alias("dimension"), null_int.alias("incident_year"),
                                     null_int.alias("incident_month"),
                                     F.col("district_name").alias("group_name"), *m))
        .unionByName(battalion.select(F.lit("battalion").alias("dimension"), null_int.alias("incident_year"),
                                      null_int.alias("incident_month"),
                                      F.col("battalion_id").alias("group_name"), *m))
    )
