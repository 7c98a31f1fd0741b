"""The scheduled job: ingest new files, then rebuild the typed table, then the totals.

Each layer runs only after the previous one succeeded; a failure raises and
leaves the later layers' stored tables as they were (a new version of a
table becomes visible only once it is completely written).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from emberline.plans.refresh import RefreshResult, refresh_all, run_timestamp
from emberline.sources.ingest import IngestPaths, ingest_new_files, read_raw
from emberline.spec import CSV_HEADER, INCIDENTS, FeedSpec


def daily_run(spark: SparkSession, paths: IngestPaths, out_dir: str,
              csv_header: list[str] | None = None, run_ts: datetime | None = None,
              spec: FeedSpec = INCIDENTS) -> RefreshResult:
    """One scheduled run over the landing folder; returns the refreshed tables."""
    ingest_new_files(spark, paths, list(csv_header or CSV_HEADER), spec)
    return refresh_all(read_raw(spark, paths, spec), out_dir, run_ts or run_timestamp(), spec)
