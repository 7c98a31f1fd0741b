"""Flags for implausible property and contents losses.

A loss is judged against incidents like it: same primary situation code,
property use code and damage level.  The level is the worst kind of damage that
any floor has, from 1 (minimum) to 4 (extreme); it is 0 where all known counts of
damaged floors are zero, and null where none is known.  Per group the quartiles
of log10(1 + loss) over its losses above zero are estimated with a mergeable
quantile sketch.  A loss above the upper fence (Q3 + k * IQR) is flagged; a
group's fence is the mean of its own and that of the wider group (situation and
use, situation, all), its own counting once per loss and the wider one ``prior``
times.  Flagged are also negative, NaN or infinite losses, and losses well above zero
on incidents without damaged floors or whose situation code marks no fire damage
(false alarms and cancelled calls).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Situation code letters that describe calls without fire damage: alarms
# without fire, cancelled dispatches and public service calls.
NO_DAMAGE_PREFIXES = ("A", "S", "P")

# Counts of damaged floors, from the least damage to the worst.
DAMAGED_FLOORS = tuple(f"number_of_floors_with_{kind}_damage" for kind in ("minimum", "significant", "heavy", "extreme"))


def code(c: str) -> Column:
    """The code part of a ``CODE - label`` value, upper case and trimmed."""
    return F.upper(F.trim(F.split(F.col(c), " - ", 2)[0]))


def damage_level(columns: list[str]) -> Column:
    """The worst kind of damage with a floor to it, 0 for none, null if no count is known; a missing column is unknown."""
    levels = [F.when(F.col(c) > 0, level).when(F.col(c) == 0, 0)
              for level, c in enumerate(DAMAGED_FLOORS, 1) if c in columns]
    return F.array_max(F.array(F.lit(None).cast("int"), *levels))


def loss_anomaly_flags(silver: DataFrame, fence: float = 1.5, prior: int = 20,
                       no_damage_limit: float = 10_000.0) -> DataFrame:
    """One row per flagged loss: id, loss_type, loss, situation and use codes, damage level, reason, fence."""
    base = silver.select(
        "id", code("primary_situation").alias("situation"), code("property_use").alias("property_use"),
        damage_level(silver.columns).alias("damage_level"),
        F.inline(F.array(
            F.struct(F.lit("property").alias("loss_type"), F.col("estimated_property_loss").alias("loss")),
            F.struct(F.lit("contents").alias("loss_type"), F.col("estimated_contents_loss").alias("loss")),
        )),
    ).where(F.col("loss").isNotNull())
    finite = ~F.isnan("loss") & (F.abs("loss") != F.lit(float("inf")))
    scaled = F.log10(F.lit(1.0) + F.col("loss"))
    usable = base.where(finite & (F.col("loss") > 0)).withColumn("_s", scaled)
    quartiles = F.percentile_approx("_s", [0.25, 0.75], 1000)
    groups = (["situation", "property_use", "damage_level"], ["situation", "property_use"], ["situation"], [])
    j = base.alias("b")
    for i, keys in enumerate(groups):
        stats = usable.groupBy("loss_type", *keys).agg(
            F.count(F.lit(1)).alias("_n"), (quartiles[1] + fence * (quartiles[1] - quartiles[0])).alias("_fence"))
        name = f"s{i}"
        same = [F.col(f"b.{k}").eqNullSafe(F.col(f"{name}.{k}")) for k in ("loss_type", *keys)]
        j = j.join(stats.alias(name), same, "left")
    *narrower, widest = (f"s{i}" for i in range(len(groups)))
    upper = F.col(f"{widest}._fence")
    for group in reversed(narrower):
        n = F.coalesce(f"{group}._n", F.lit(0))
        upper = (n * F.coalesce(f"{group}._fence", F.lit(0.0)) + prior * upper) / (n + prior)
    no_damage = F.substring(F.col("b.situation"), 1, 1).isin(list(NO_DAMAGE_PREFIXES))
    loss = F.col("b.loss")
    reason = (
        F.when(F.isnan(loss) | (F.abs(loss) == F.lit(float("inf"))), "not_finite")
        .when(loss < 0, "negative")
        .when(F.log10(F.lit(1.0) + loss) > upper, "high_for_group")
        .when((F.col("b.damage_level") == 0) & (loss > F.lit(no_damage_limit)), "loss_without_damage")
        .when(no_damage & (loss > F.lit(no_damage_limit)), "loss_without_fire")
    )
    return j.select(
        F.col("b.id").alias("id"), F.col("b.loss_type").alias("loss_type"), loss.alias("loss"),
        F.col("b.situation").alias("situation"), F.col("b.property_use").alias("property_use"),
        F.col("b.damage_level").alias("damage_level"), reason.alias("reason"),
        (F.pow(F.lit(10.0), upper) - 1).alias("group_upper_fence"),
    ).where(F.col("reason").isNotNull())
