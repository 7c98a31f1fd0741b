"""Lookups in a table stored by key, and battalions filled in, over rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from emberline.operators import impute, reports
from emberline.sources.tables import publish


def rows_scanned(df) -> int:
    """The rows that a query's only scan read when it was collected."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    return scan.metrics().apply("numOutputRows").value()


def test_a_lookup_skips_the_other_row_groups(spark, tmp_path):
    # Even ids only, in no order.
    rows = spark.range(200_000).select((F.col("id") * 7919 % 200_000 * 2).alias("id"), F.rand(1).alias("x"))
    stored = publish(rows, f"{tmp_path}/typed", lookup_key="id")
    wanted = [-5, *range(0, 30, 2), 123_456]
    found = reports.stored_rows_of(stored, wanted)
    assert sorted(r.id for r in found.collect()) == wanted[1:]
    assert 16 <= rows_scanned(found) < 80_000
    absent = reports.stored_rows_of(stored, [123_457])
    assert absent.collect() == [] and rows_scanned(absent) == 0
    assert reports.stored_rows_of(stored, []).collect() == []


def test_missing_battalions_follow_station_and_district(spark, tmp_path):
    names = ["battalion", "station_area", "neighborhood_district", "zipcode", "box", "supervisor_district", "point"]
    known = [(i, f"B{i % 4:02}", f"{i % 4}", "Mission", None, None, None, None) for i in range(200)]
    asked = [(900, None, " 02", "mission ", None, None, None, None), (901, None, None, None, None, None, None, None)]
    typed = spark.createDataFrame(known + asked, "id long, " + ", ".join(f"{n} string" for n in names))
    predictions, accuracy = impute.impute_battalion(typed, f"{tmp_path}/model")
    got = {r.id: r.predicted_battalion for r in predictions.collect()}
    assert got.keys() == {900, 901} and got[900] == "B02" and got[901] in {"B00", "B01", "B02", "B03"}
    scores = accuracy.first()
    assert scores.accuracy == pytest.approx(1.0) and 10 < scores.test_rows < 90
