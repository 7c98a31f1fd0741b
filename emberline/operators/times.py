"""How fast units arrive, and how many incidents a battalion has open at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.cleaning import clock_seconds
from emberline.operators.aggregate import month_keys
from emberline.operators.position import running_total
from emberline.sources.tables import Scratch

DAY = 86400


def response_times(silver: DataFrame) -> DataFrame:
    """Per battalion and month: incidents, those with usable times, and median and 90th percentile from alarm to arrival.

    An incident is timed when both times can be read and arrival is not before
    alarm.  The quantiles are exact: incidents are counted per distinct number
    of seconds first, so a group's window holds a small row for each of these.
    """
    taken = clock_seconds("arrival_dttm") - clock_seconds("alarm_dttm")
    keys = ["battalion", "incident_year", "incident_month"]
    counts = silver.select("battalion", *month_keys(), F.when(taken >= 0, taken).alias("seconds")) \
        .groupBy(*keys, "seconds").agg(F.count(F.lit(1)).alias("n"))
    timed = F.when(F.col("seconds").isNotNull(), F.col("n")).otherwise(0)
    group = Window.partitionBy(*keys)
    ranked = counts.withColumn("_timed", timed).withColumn("_up_to", F.sum("_timed").over(group.orderBy("seconds"))) \
        .withColumn("_all", F.sum("_timed").over(group))

    def quantile(percent: int) -> Column:
        return F.min(F.when(F.col("_up_to") * 100 >= F.col("_all") * percent, F.col("seconds")))

    return ranked.groupBy(*keys).agg(
        F.sum("n").alias("incidents"), F.sum("_timed").alias("timed"),
        quantile(50).alias("median_seconds"), quantile(90).alias("p90_seconds"))


def year_of(seconds: Column) -> Column:
    return F.year(F.date_from_unix_date(F.floor(seconds / DAY).cast("int")))


def peak_load(silver: DataFrame) -> DataFrame:
    """Per battalion and year the incidents open in it, the most at one moment, and the first such second (UTC).

    An incident is open from its alarm up to, but not including, its close.
    Alarms and closes change a running count; changes are summed per second and
    counted over time ranges, with the counts carried from range to range, so a
    busy battalion is shared out among tasks.
    """
    scratch = Scratch(silver.sparkSession, "load")
    spans = scratch.store(silver.select("battalion", clock_seconds("alarm_dttm").alias("alarm"), clock_seconds("close_dttm").alias("close"))
                          .where("close > alarm"))
    # An incident still counts in the year of the last second before its close.
    first, last = year_of(F.col("alarm")), year_of(F.col("close") - 1)
    ends = F.array(F.struct(first.alias("load_year"), F.lit(1).alias("begun"), F.lit(0).alias("ended")),
                   F.struct(last.alias("load_year"), F.lit(0).alias("begun"), F.lit(1).alias("ended")))
    span = spans.groupBy("battalion").agg(F.min(first).alias("first"), F.max(last).alias("last"))
    years = spans.select("battalion", F.inline(ends)).unionByName(span.select(
        "battalion", F.explode(F.sequence("first", "last")).alias("load_year"), F.lit(0).alias("begun"), F.lit(0).alias("ended"))) \
        .groupBy("battalion", "load_year").agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
    so_far = Window.partitionBy("battalion").orderBy("load_year")
    open_in = scratch.store(years.select("battalion", "load_year", (
        F.sum("begun").over(so_far) - F.sum("ended").over(so_far) + F.col("ended")).alias("open_incidents")).where("open_incidents > 0"))

    changes = F.array(F.struct(F.col("alarm").alias("second"), F.lit(1).alias("change")), F.struct(F.col("close").alias("second"), F.lit(-1).alias("change")))
    # A year may begin with incidents open and no change in its first second.
    new_years = open_in.select("battalion", (F.unix_date(F.make_date("load_year", F.lit(1), F.lit(1))).cast("bigint") * DAY).alias("second"), F.lit(0).alias("change"))
    moments = spans.select("battalion", F.inline(changes)).unionByName(new_years).groupBy("battalion", "second").agg(F.sum("change").alias("change"))
    counted = running_total(moments, scratch, "change", ["battalion", "second"], ["battalion"])
    peaks = counted.groupBy("battalion", year_of(F.col("second")).alias("load_year")).agg(
        F.max(F.struct((F.col("before") + F.col("change")).alias("peak"), (-F.col("second")).alias("first"))).alias("top"))
    none = F.lit(None).cast("struct<peak: bigint, first: bigint>")
    return peaks.select("battalion", "load_year", F.lit(None).cast("bigint").alias("open_incidents"), "top") \
        .unionByName(open_in.withColumn("top", none)).groupBy("battalion", "load_year") \
        .agg(F.max("open_incidents").alias("open_incidents"), F.max("top").alias("top")).where("open_incidents > 0") \
        .select("battalion", "load_year", "open_incidents", "top.peak", F.timestamp_seconds(-F.col("top.first")).alias("peak_at"))
