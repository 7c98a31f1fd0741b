import datetime as dt

from emberline import reference_sql
from emberline.operators.conform import conform_schema
from emberline.plans import refresh
from emberline.sources.tables import input_table, scratch_path
from emberline.spec import RAW_COLUMNS
from tests.helpers import duck, rows

RUN_TS = dt.datetime(2024, 1, 1, 12, 0, 0)


def raw_rows(spark, records):
    """Made-up raw rows: (file, line, id, incident_number, date, property, contents, district, battalion)."""
    out = []
    for f, line, rid, inc, date, prop, cont, district, battalion in records:
        vals = {c: None for c in RAW_COLUMNS}
        vals.update(id=rid, incident_number=inc, incident_date=date, estimated_property_loss=prop,
                    estimated_contents_loss=cont, neighborhood_district=district, battalion=battalion)
        out.append((f, line, *[vals[c] for c in RAW_COLUMNS]))
    schema = "file_name string, line_no bigint, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)
    return spark.createDataFrame(out, schema)


HAND = [
    ("a.csv", 2, "1", "101", "2020/01/05", "100.5", "10", "North", "B01"),
    ("a.csv", 3, "1", "101", "2020/01/05", "100.5", "10", "North", "B01"),
    ("a.csv", 4, " 2 ", "102", "2020/01/31", "NA", "20", " North", "B01"),
    ("a.csv", 5, "10", "103", "2020/02/01", "1,000", None, "None", "B02"),
    ("a.csv", 6, "abc", "104", "2020/03/01", "7", "1", "South", "B02"),
    ("a.csv", 7, None, "105", "2020/03/02", "9", "2", "South", "B02"),
    ("a.csv", 8, "3", "106", "NA", "1e3", "5", "NULL", "UU - Undetermined"),
]


def test_hand_example_silver_and_gold(spark):
    raw = raw_rows(spark, HAND)
    silver = refresh.build_silver(raw, RUN_TS)
    got = {r["id"]: (r["incident_number"], r["estimated_property_loss"], r["neighborhood_district"], r["battalion"])
           for r in silver.collect()}
    # the invalid ids collapse into -1, keeping the latest of them (line 7)
    assert got == {
        -1: (105, 9.0, "South", "B02"),
        1: (101, 100.5, "North", "B01"),
        2: (102, None, " North", "B01"),
        3: (106, 1000.0, "NULL", None),
        10: (103, None, None, "B02"),
    }
    gold = {(r["dimension"], r["incident_year"], r["incident_month"], r["group_name"]):
            (r["total_incidents"], r["total_property_loss"], r["total_contents_loss"])
            for r in refresh.gold_long(silver).collect()}
    assert gold[("time", None, None, None)] == (1, 1000.0, 5.0)
    assert gold[("time", 2020, 1, None)] == (2, 100.5, 30.0)
    assert gold[("time", 2020, 2, None)] == (1, None, None)
    assert gold[("time", 2020, 3, None)] == (1, 9.0, 2.0)
    assert gold[("district", None, None, None)] == (1, None, None)
    assert gold[("battalion", None, None, "B01")] == (2, 100.5, 30.0)
    assert sum(v[0] for k, v in gold.items() if k[0] == "battalion") == 5


def test_strict_keys_drop_invalid(spark):
    silver = refresh.build_silver(raw_rows(spark, HAND), RUN_TS, strict_keys=True)
    assert sorted(r["id"] for r in silver.collect()) == [1, 2, 3, 10]


def test_conform_matches_reference_sql(spark, sf001, odd):
    for d in (sf001, odd):
        got = conform_schema(input_table(spark, d, "incident_rows"))
        assert rows(got) == duck(d, reference_sql.typed_incident_rows(), got.columns)


def test_silver_and_gold_match_reference_sql(spark, sf001, odd):
    for d in (sf001, odd):
        result = refresh.refresh_all(input_table(spark, d, "incident_rows"), scratch_path(spark, "t"), RUN_TS)
        cols = [c for c in result.silver.columns if c != "silver_loaded_at"]
        assert rows(result.silver, cols) == duck(d, reference_sql.latest_incident_rows(), cols)
        assert rows(result.gold_long) == duck(d, reference_sql.incident_totals(), result.gold_long.columns)
        assert {r["stage"]: r["row_count"] for r in refresh.audit_frame(spark, result.counts).collect()}["raw"] \
            == input_table(spark, d, "incident_rows").count()


def test_silver_rerun_is_stable_and_unique(spark, sf0001):
    raw = input_table(spark, sf0001, "incident_rows")
    a = refresh.build_silver(raw, RUN_TS)
    b = refresh.build_silver(raw.repartition(5), RUN_TS)
    assert rows(a) == rows(b)
    assert a.count() == a.select("id").distinct().count()
