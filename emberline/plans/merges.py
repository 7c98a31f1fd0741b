"""Upserts of fresh rows into stored tables, written back as a new version."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from emberline.operators.upsert import upsert
from emberline.plans.refresh import run_timestamp, stamp
from emberline.sources.tables import publish

GOLD_KEYS = {
    "month_totals": ["incident_year", "incident_month"],
    "district_totals": ["district_name"],
    "battalion_totals": ["battalion_id"],
}


def merge_silver(stored: DataFrame, fresh_silver: DataFrame, table_dir: str) -> DataFrame:
    """Replace matched ids entirely, insert new ids, keep the other stored rows.

    The merged rows go to a new version of the table, so the stored snapshot
    stays readable until the merge is complete.
    """
    merged = upsert(stored, fresh_silver.select(*stored.columns), ["id"], null_safe=True)
    return publish(merged.select(*fresh_silver.columns), table_dir)


def merge_gold(stored: DataFrame, fresh: DataFrame, table: str, table_dir: str,
               run_ts: datetime | None = None) -> DataFrame:
    """Upsert fresh totals into a stored totals table, keys compared null-safely."""
    if "gold_loaded_at" not in fresh.columns:
        fresh = stamp(fresh, "gold_loaded_at", run_ts or run_timestamp())
    merged = upsert(stored, fresh.select(*stored.columns), GOLD_KEYS[table], null_safe=True)
    return publish(merged, table_dir)
