"""Merges and the layer comparison over a few rows made up for the test, with results worked out by hand."""

from datetime import datetime

import pytest
from emberline.plans import jobs
from emberline.plans.refresh import build_silver
from emberline.sources.ingest import raw_table_schema

OLD = datetime(2020, 1, 1)
ROWS = [
    dict(file_name="f1", line_no=2, id="10", incident_date="2021/01/05", neighborhood_district="Dock",
         battalion="B1", estimated_property_loss="5", address="1 Pier"),
    dict(file_name="f2", line_no=2, id="010", incident_date="2021/01/06", neighborhood_district="Dock",
         battalion="B2", estimated_property_loss="7"),
    dict(file_name="f2", line_no=3, id="11"),
]


def raw(spark, rows):
    schema = raw_table_schema()
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    raw(spark, ROWS).write.parquet(f"{folder}/incident_rows.parquet")
    snapshot = build_silver(raw(spark, [dict(ROWS[0], file_name="f0"), dict(ROWS[0], id="12")]), OLD)
    snapshot.write.parquet(f"{folder}/incident_snapshot.parquet")
    totals = "total_incidents long, total_property_loss double, total_contents_loss double, gold_loaded_at timestamp"
    for name, keys, stored in [
        ("month_totals", "incident_year int, incident_month int",
         [(2021, 1, 99, 1.0, 2.0, OLD), (2020, 12, 4, None, 1.0, OLD), (None, None, 3, 1.0, 1.0, OLD)]),
        ("district_totals", "district_name string", [("dock", 4, 1.0, None, OLD), (None, 3, 1.0, 1.0, OLD)]),
        ("battalion_totals", "battalion_id string", [("B1", 4, 1.0, None, OLD), ("B2", 3, 1.0, 1.0, OLD)]),
    ]:
        spark.createDataFrame(stored, f"{keys}, {totals}").write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job, expected", [
    (jobs.gold_month_merge_job, {(2021, 1, 1, 7.0, None, False), (2020, 12, 4, None, 1.0, True),
                                 (None, None, 1, None, None, False)}),
    (jobs.gold_district_merge_job, {("Dock", 1, 7.0, None, False), ("dock", 4, 1.0, None, True),
                                    (None, 1, None, None, False)}),
    (jobs.gold_battalion_merge_job, {("B1", 4, 1.0, None, True), ("B2", 1, 7.0, None, False),
                                     (None, 1, None, None, False)}),
])
def test_totals_replace_stored_ones_of_the_same_key(spark, tables, job, expected):
    assert {(*r[:-1], r.gold_loaded_at == OLD) for r in job(spark, tables).collect()} == expected


def test_typed_rows_replace_the_snapshot_entirely(spark, tables):
    got = {r.id: (r.file_name, r.address, r.battalion, r.silver_loaded_at == OLD)
           for r in jobs.silver_merge_job(spark, tables).collect()}
    assert got == {10: ("f2", None, "B2", False), 11: ("f2", None, None, False), 12: ("f1", "1 Pier", "B1", True)}


def test_layers_side_by_side(spark, tables):
    got = {(r.side, r.id, r.file_name, r.line_no) for r in jobs.compare_layers_job(spark, tables).collect()}
    assert got == {("typed", 10, "f2", 2), ("typed", 11, "f2", 3),
                   ("raw", 10, "f1", 2), ("raw", 10, "f2", 2), ("raw", 11, "f2", 3)}
