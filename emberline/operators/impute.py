"""Fill in missing battalions from station area, district and location fields.

The model is a decision list of lookup tables learned with aggregations: for
each feature, in order of how well it tells the battalion, the most frequent
label per feature value.  A row takes the label of the first feature whose
value was seen in training, else the overall most frequent label.  Training
and prediction are joins and group-bys, so they scale with the table; the
tables themselves are small (one row per feature value).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.sources.tables import Scratch, publish

LABEL = "battalion"


def _key(c: str) -> Column:
    """A forgiving form of a feature value: trimmed, upper case, no leading zeros."""
    v = F.upper(F.regexp_replace(F.col(c).cast("string"), r"^[\s]+|[\s]+$", ""))
    return F.when(v != "", F.regexp_replace(v, r"^0+(?=.)", ""))


def _grid(point: str, cell: float = 0.01) -> Column:
    lon = F.regexp_extract(F.col(point), r"POINT \(([-0-9.]+) ([-0-9.]+)\)", 1).try_cast("double")
    lat = F.regexp_extract(F.col(point), r"POINT \(([-0-9.]+) ([-0-9.]+)\)", 2).try_cast("double")
    return F.concat_ws(",", F.floor(lon / cell).cast("string"), F.floor(lat / cell).cast("string"))


# Features in decision order: (name, expression over the typed table).
def features() -> list[tuple[str, Column]]:
    return [
        ("station_district", F.concat_ws("|", _key("station_area"), _key("neighborhood_district"))),
        ("station_area", _key("station_area")),
        ("zipcode", _key("zipcode")),
        ("neighborhood_district", _key("neighborhood_district")),
        ("grid", _grid("point")),
        ("box", _key("box")),
        ("supervisor_district", _key("supervisor_district")),
    ]


def featurize(silver: DataFrame) -> DataFrame:
    return silver.select("id", LABEL, *[expr.alias(name) for name, expr in features()])


def split_ids(df: DataFrame, test_share: float = 0.2, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """A random but reproducible split by id (hash of the id and a seed)."""
    u = (F.abs(F.xxhash64(F.col("id"), F.lit(seed))) % 10_000) / 10_000.0
    return df.where(u >= test_share), df.where(u < test_share)


@dataclass
class LookupModel:
    tables: dict[str, DataFrame]
    fallback: DataFrame

    def save(self, path: str) -> LookupModel:
        """Store the model; the one returned reads the stored tables."""
        return LookupModel({name: publish(table, f"{path}/{name}") for name, table in self.tables.items()},
                           publish(self.fallback, f"{path}/_fallback"))

    def predict(self, rows: DataFrame) -> DataFrame:
        out = rows
        picks = []
        for name, table in self.tables.items():
            out = out.join(table.withColumnRenamed("label", f"_p_{name}"), name, "left")
            picks.append(F.col(f"_p_{name}"))
        out = out.join(F.broadcast(self.fallback.withColumn("_k", F.lit(1))),
                       F.lit(1) == F.col("_k"), "left")
        return out.withColumn("predicted_battalion", F.coalesce(*picks, F.col("_fallback")))


def train(labelled: DataFrame, min_support: int = 1) -> LookupModel:
    """Most frequent label per value of each feature; ties go to the smaller label."""
    tables = {}
    for name, _ in features():
        counts = labelled.where(F.col(name).isNotNull()).groupBy(name, LABEL).agg(F.count(F.lit(1)).alias("n"))
        best = counts.withColumn("_r", F.row_number().over(
            Window.partitionBy(name).orderBy(F.col("n").desc(), F.col(LABEL))))
        tables[name] = best.where((F.col("_r") == 1) & (F.col("n") >= min_support)).select(
            name, F.col(LABEL).alias("label"))
    top = labelled.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col(LABEL)).limit(1)
    return LookupModel(tables, top.select(F.col(LABEL).alias("_fallback")))


def impute_battalion(silver: DataFrame, model_dir: str | None = None,
                     seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """(predictions for ids with a null battalion, held-out accuracy).

    The model is trained on 80% of the labelled ids and scored on the other
    20%; the same model fills in the missing battalions.
    """
    # Every lookup table, the test and the predictions read these rows.
    rows = Scratch(silver.sparkSession, "features").store(featurize(silver))
    labelled = rows.where(F.col(LABEL).isNotNull())
    train_rows, test_rows = split_ids(labelled, 0.2, seed)
    model = train(train_rows)
    if model_dir:
        model = model.save(model_dir)
    scored = model.predict(test_rows)
    accuracy = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("predicted_battalion") == F.col(LABEL)).cast("double")).alias("accuracy"),
    )
    predictions = model.predict(rows.where(F.col(LABEL).isNull())).select("id", "predicted_battalion")
    return predictions, accuracy
