"""Keep one row per key: the latest delivery wins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.spec import INCIDENTS, FeedSpec


def keep_latest(
    df: DataFrame,
    keys: list[str] | None = None,
    order: list[str] | None = None,
    spec: FeedSpec = INCIDENTS,
) -> DataFrame:
    """One row per key: the greatest ``file_name``, then the greatest ``line_no``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so every map task forwards at most one row per key; a hot key
    such as the shared invalid id costs one row per task, not all its rows.
    """
    keys = keys or [spec.key]
    order = order or [spec.file_column, spec.line_column]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def drop_invalid_key(df: DataFrame, spec: FeedSpec = INCIDENTS) -> DataFrame:
    """Remove rows carrying the shared invalid key."""
    if spec.invalid_key is None:
        return df.where(F.col(spec.key).isNotNull())
    return df.where(F.col(spec.key) != F.lit(spec.invalid_key))
