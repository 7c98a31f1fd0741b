"""Where incidents concentrate each year, whatever the borders of districts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POINT = r"^POINT \((-?)([0-9]+)(?:\.([0-9]+))? (-?)([0-9]+)(?:\.([0-9]+))?\)\z"
#: Cells for each degree; a cell is five thousandths wide.
PER_DEGREE, THOUSANDTHS = 200, 5


def cell(place: int, limit: int) -> Column:
    """The cell of one coordinate of ``point``, told from its digits as written; null beyond the limit."""
    sign, whole, fraction = (F.regexp_extract("point", POINT, place + i) for i in range(3))
    digits = F.rpad(F.left(fraction, F.lit(3)), 3, "0").cast("int")
    degrees = F.regexp_extract(whole, "^0*([0-9]{1,3})$", 1)
    steps = F.when(degrees != "", degrees).cast("long") * PER_DEGREE + F.floor(digits / THOUSANDTHS)
    inside = (digits % THOUSANDTHS != 0) | F.substring(fraction, 4, 1 << 30).rlike("[1-9]")
    beyond = (steps > limit * PER_DEGREE) | ((steps == limit * PER_DEGREE) & inside)
    return F.when(~beyond, F.when(sign == "-", -(steps + inside.cast("long"))).otherwise(steps))


def around(cells: DataFrame, value: str, *keys: str) -> DataFrame:
    """The sum of a value over each cell and its eight neighbours."""
    steps = F.array(*[F.struct((F.col("cell_x") + x).alias("cell_x"), (F.col("cell_y") + y).alias("cell_y")) for x in (-1, 0, 1) for y in (-1, 0, 1)])
    return cells.select(*keys, value, F.inline(steps)).groupBy(*keys, "cell_x", "cell_y").agg(F.sum(value).alias(value))


def hotspots(silver: DataFrame) -> DataFrame:
    """Per year and cell of the city its incidents and the Getis-Ord score of it with its neighbours.

    The city is every cell that ever had an incident.  A score is null when the
    cells don't differ or all of them are neighbours.
    """
    placed = silver.where(F.col("incident_date").isNotNull() & F.col("point").rlike(POINT)).select(
        F.year("incident_date").alias("incident_year"), cell(1, 180).alias("cell_x"), cell(4, 90).alias("cell_y")) \
        .where("cell_x IS NOT NULL AND cell_y IS NOT NULL")
    counts = placed.groupBy("incident_year", "cell_x", "cell_y").agg(F.count(F.lit(1)).alias("incidents"))
    city = counts.select("cell_x", "cell_y").distinct()
    near = city.join(around(city.withColumn("w", F.lit(1)), "w"), ["cell_x", "cell_y"])
    n = city.count()
    # One row per calendar year.
    years = counts.groupBy("incident_year").agg(F.sum("incidents").alias("total"), F.sum(F.col("incidents") * F.col("incidents")).alias("squares"))
    known = F.lit(sorted(r[0] for r in years.select("incident_year").collect())).cast("array<int>")
    every = near.withColumn("incident_year", F.explode(known)).join(years, "incident_year") \
        .join(counts, ["incident_year", "cell_x", "cell_y"], "left") \
        .join(around(counts.withColumnRenamed("incidents", "t"), "t", "incident_year"), ["incident_year", "cell_x", "cell_y"], "left")
    spread = n * F.col("squares") - F.col("total") * F.col("total")
    weight = F.col("w") * n - F.col("w") * F.col("w")
    # With mean total / n and deviation sqrt(spread) / n, both sides of the fraction are taken n times.
    score = (F.coalesce("t", F.lit(0)) * n - F.col("w") * F.col("total")) / F.sqrt(spread.cast("double") * weight / max(n - 1, 1))
    return every.select("incident_year", "cell_x", "cell_y", F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"),
                        F.when((spread > 0) & (weight > 0), F.round(score, 6)).alias("score"))
