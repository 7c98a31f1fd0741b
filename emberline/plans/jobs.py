"""Jobs over a folder of delivered tables, one function per report or step.

Each job takes the Spark session and the folder holding the Parquet tables
(``incident_rows``, ``landing_files``, ``incident_snapshot`` and the stored
totals) and returns its result as a DataFrame.  Jobs that store tables write
them under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators import compare, history, quality, reports
from emberline.operators.aggregate import totals_by_month_district
from emberline.operators.conform import conform_schema
from emberline.operators.times import peak_load, response_times
from emberline.plans.merges import merge_gold, merge_silver
from emberline.plans.refresh import build_silver, gold_long, refresh_all, refresh_silver, split_gold
from emberline.plans.restored import recover_dates, restore_ids
from emberline.sources.tables import Scratch, complete_copies, input_table, publish, raw_table, read_table, scratch_path


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_table(spark, tables_dir)


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_silver(_raw(spark, tables_dir))


# Lookups and reports ---------------------------------------------------------------------


def filter_key_in_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the ten smallest ids plus id 0, looked up in a typed table that is stored for lookups."""
    silver = publish(_silver(spark, tables_dir), scratch_path(spark, "silver-by-id"), lookup_key="id")
    return reports.stored_rows_of(silver, [r["id"] for r in reports.lookup_ids(silver).collect()])


def filter_cast_key_in_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose text id reads as one of the ten smallest typed ids or 0."""
    raw = _raw(spark, tables_dir)
    return reports.filter_cast_key_in(raw, reports.lookup_ids(build_silver(raw)))


def compare_layers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the ten smallest ids beside the raw rows they came from."""
    raw = _raw(spark, tables_dir)
    return reports.compare_layers(raw, build_silver(raw))


def preview_limit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five whole raw rows."""
    return reports.preview(_raw(spark, tables_dir), 5)


def sort_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ids in numeric order and raw id texts in code-point order."""
    raw = _raw(spark, tables_dir)
    return reports.sort_keys(raw, build_silver(raw))


def first_months_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten earliest months of totals, undated first."""
    months = split_gold(gold_long(_silver(spark, tables_dir)))["month_totals"]
    return reports.first_months(months)


def top_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten districts and ten battalions with the most incidents."""
    return reports.top_groups(gold_long(_silver(spark, tables_dir)))


def gold_by_month_district_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per month and district."""
    return totals_by_month_district(_silver(spark, tables_dir))


# Data quality -----------------------------------------------------------------------------


def column_quality_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.column_quality_profile(_raw(spark, tables_dir))


def null_token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_token_counts(_raw(spark, tables_dir))


def invalid_row_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write bad rows to a quarantine table and clean rows, unchanged, to their own; return the quarantine."""
    bad, good = quality.split_quarantine(_raw(spark, tables_dir))
    out = scratch_path(spark, "quarantine")
    stored_bad = publish(bad, f"{out}/quarantine")
    publish(good, f"{out}/clean")
    return stored_bad


def invalid_id_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invalid_id_values(_raw(spark, tables_dir))


def exact_duplicate_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.exact_duplicate_rows(_raw(spark, tables_dir))


def district_spelling_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.district_spelling_variants(_silver(spark, tables_dir))


def stale_modified_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.stale_modified_files(input_table(spark, tables_dir, "landing_files"))


# Delivery history -------------------------------------------------------------------------


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform_schema(_raw(spark, tables_dir))


def ordered_delivery_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.ordered_delivery_replay(_typed(spark, tables_dir))


def delivery_change_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.delivery_change_summary(_typed(spark, tables_dir))


def gold_group_moves_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.group_moves(_typed(spark, tables_dir))


def month_restatement_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.month_restatement_log(_typed(spark, tables_dir))


def id_version_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.version_history(_typed(spark, tables_dir))


def late_arrival_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.late_arrival_profile(_typed(spark, tables_dir), input_table(spark, tables_dir, "landing_files"))


def silver_as_of_delivery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed table as it stood after the lower-median landed file."""
    raw = _raw(spark, tables_dir)
    return build_silver(history.rows_as_of(raw, history.lower_median_file(raw)))


# Stored tables: merges, diffs, reconciliation ---------------------------------------------


def silver_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows merged into the stored snapshot; they are stored first, as the merge reads them twice."""
    stored = input_table(spark, tables_dir, "incident_snapshot")
    fresh = Scratch(spark, "fresh-silver").store(_silver(spark, tables_dir))
    return merge_silver(stored, fresh, scratch_path(spark, "silver-merge"))


def _gold_merge(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    stored = input_table(spark, tables_dir, table)
    fresh = Scratch(spark, "fresh-totals").store(split_gold(gold_long(_silver(spark, tables_dir)))[table])
    return merge_gold(stored, fresh, table, scratch_path(spark, f"{table}-merge"))


def gold_month_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold_merge(spark, tables_dir, "month_totals")


def gold_district_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold_merge(spark, tables_dir, "district_totals")


def gold_battalion_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold_merge(spark, tables_dir, "battalion_totals")


def silver_change_set_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = input_table(spark, tables_dir, "incident_snapshot")
    return compare.change_set(stored, _silver(spark, tables_dir))


def gold_restatement_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    old = compare.stored_long(*(input_table(spark, tables_dir, t)
                                for t in ("month_totals", "district_totals", "battalion_totals")))
    return compare.restatement_diff(old, gold_long(_silver(spark, tables_dir)))


def gold_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh silver and gold, then check the stored totals against the typed rows."""
    result = refresh_all(_raw(spark, tables_dir), scratch_path(spark, "reconcile"))
    return compare.reconciliation(result.silver, result.gold_long)

# Landing listing and incremental refresh ---------------------------------------------------


def csv_header_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed file's header against the most common header of the folder."""
    from emberline.sources.landing import check_headers
    return check_headers(input_table(spark, tables_dir, "landing_files"))


def incremental_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the landed files one at a time into empty stored tables; the final typed table."""
    from emberline.plans.incremental import file_names, fold_files
    raw = _raw(spark, tables_dir)
    silver, _ = fold_files(spark, raw, scratch_path(spark, "incremental"), file_names(raw))
    return silver


def incident_history_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the history of all files but the last, then fold in the last one."""
    from emberline.plans.incident_history import IncidentHistory
    from emberline.plans.incremental import file_names
    raw = _raw(spark, tables_dir)
    history = IncidentHistory(spark, scratch_path(spark, "history"))
    *earlier, last = file_names(raw)
    if earlier:
        history.rebuild(raw, earlier)
    history.fold(raw, last)
    return history.read()


def typed_table_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the typed table three times as files arrive; rows and stored copies after each run."""
    from emberline.plans.incremental import file_names
    raw, table = _raw(spark, tables_dir), scratch_path(spark, "typed-table")
    files, runs = file_names(raw), []
    for run in (1, 2, 3):
        arrived = files[:len(files) * run // 3]
        refresh_silver(raw.where(F.col("file_name").isin(arrived)), table)
        runs.append((run, read_table(spark, table).count(), len(complete_copies(spark, table))))
    return spark.createDataFrame(runs, "run int, row_count bigint, stored_copies int")


def delivery_withdrawal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the tables of all files, then withdraw the lower-median one; the incidents whose row came from it."""
    from emberline.plans.withdrawal import StoredLayers
    raw = _raw(spark, tables_dir)
    layers = StoredLayers(spark, scratch_path(spark, "withdrawal"))
    layers.load(raw)
    return layers.withdraw(history.lower_median_file(raw))


def month_completion_estimate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from emberline.operators.completion import month_completion
    return month_completion(_raw(spark, tables_dir), _silver(spark, tables_dir), input_table(spark, tables_dir, "landing_files"))


def incident_hotspots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from emberline.operators.hotspots import hotspots
    return hotspots(_silver(spark, tables_dir))


# Times, loads and repaired columns ------------------------------------------------------------


def response_time_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_times(_silver(spark, tables_dir))


def battalion_peak_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_load(_silver(spark, tables_dir))


def invalid_id_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the typed table with restored ids; beside it stands how many rows were restored and how many were not."""
    return restore_ids(_raw(spark, tables_dir), scratch_path(spark, "restored-ids"))


def incident_date_recovery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident dates read by several formats; the monthly totals are stored with them."""
    return recover_dates(_raw(spark, tables_dir), scratch_path(spark, "recovered-dates"))


# Estimates, samples and models -------------------------------------------------------------


def approx_distinct_ids_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from emberline.operators.approx import approx_distinct_ids_by_month
    return approx_distinct_ids_by_month(_typed(spark, tables_dir))


def approx_loss_quantiles_by_district_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from emberline.operators.approx import approx_loss_quantiles_by_district
    return approx_loss_quantiles_by_district(_silver(spark, tables_dir))


def approx_top_districts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from emberline.operators.approx import heavy_districts
    return heavy_districts(_silver(spark, tables_dir))


def review_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from emberline.operators.approx import review_sample
    return review_sample(_raw(spark, tables_dir))


def incident_link_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from emberline.operators.graph import incident_links
    return incident_links(_silver(spark, tables_dir))


def battalion_imputation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict missing battalions; the model and its held-out accuracy are stored with the run."""
    from emberline.operators.impute import impute_battalion
    run = scratch_path(spark, "battalion-model")
    predictions, accuracy = impute_battalion(_silver(spark, tables_dir), f"{run}/model")
    publish(accuracy, f"{run}/accuracy")
    return predictions


def loss_anomaly_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from emberline.operators.anomalies import loss_anomaly_flags
    return loss_anomaly_flags(_silver(spark, tables_dir))


def desk_report_matching_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from emberline.operators.desk_reports import match_reports
    return match_reports(input_table(spark, tables_dir, "desk_reports"), _raw(spark, tables_dir))


def near_duplicate_incidents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from emberline.operators.matching import near_duplicates
    return near_duplicates(_raw(spark, tables_dir))
