"""Hand-written expectations for typing, comparisons, samples, sharding of names and components."""

from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from emberline.functions.cleaning import parse_date_strict, standardize_nulls, try_bigint, try_double
from emberline.operators import matching
from emberline.operators.anomalies import loss_anomaly_flags
from emberline.operators.approx import review_sample
from emberline.operators.compare import doubles_differ
from emberline.operators.conform import conform_schema
from emberline.operators.graph import components, link_components
from emberline.operators.matching import near_duplicates
from emberline.operators.position import running_total
from emberline.plans.refresh import build_silver, stamp
from emberline.sources.ingest import literal_path
from emberline.sources.tables import Scratch
from emberline.spec import RAW_COLUMNS, FeedSpec


def values(spark, column, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(column(F.col("v"))).collect()]


def test_a_final_line_break_is_part_of_the_value(spark):
    assert values(spark, try_bigint, ["12\n", " 12 "]) == [None, 12]
    assert values(spark, try_double, ["1.5\n", "1.5"]) == [None, 1.5]
    assert values(spark, standardize_nulls, ["NA\n", "NA"]) == ["NA\n", None]


def test_dates_follow_the_given_format(spark):
    got = values(spark, lambda c: parse_date_strict(c, "dd-MM-yyyy"), ["03-02-2021", "2021/02/03", "3-2-2021", "30-02-2021"])
    assert got == [date(2021, 2, 3), None, None, None]


def test_load_stamp_is_the_given_instant(spark):
    when = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)
    assert stamp(spark.range(1), "at", when).select(F.unix_timestamp("at")).first()[0] == int(when.timestamp())


def test_strict_keys_keep_a_readable_minus_one(spark):
    rows = [("f", n, v, *[None] * (len(RAW_COLUMNS) - 1)) for n, v in enumerate(["-1", "x", None, "7"])]
    raw = spark.createDataFrame(rows, "file_name string, line_no bigint, " + ", ".join(f"{c} string" for c in RAW_COLUMNS))
    assert sorted(r.id for r in build_silver(raw, strict_keys=True).collect()) == [-1, 7]
    assert sorted((r.id, r.line_no) for r in build_silver(raw).collect()) == [(-1, 2), (7, 3)]


def test_infinity_differs_from_any_other_number(spark):
    inf = float("inf")
    df = spark.createDataFrame([(inf, 5.0), (inf, inf), (inf, -inf), (1.0, 1.0 + 1e-12)], "a double, b double")
    assert [r[0] for r in df.select(doubles_differ(F.col("a"), F.col("b"))).collect()] == [True, False, True, False]


def test_sample_does_not_depend_on_partitions(spark):
    rows = spark.range(20_000).select(F.lit("f").alias("file_name"), F.col("id").alias("line_no"))
    a, b = ({r.line_no for r in review_sample(rows.repartition(n)).collect()} for n in (3, 8))
    assert a == b and 120 < len(a) < 280


def test_a_small_group_is_judged_by_a_wider_one(spark):
    usual = [(i, "111 - Fire", "400 - Home", 100.0 + i % 7, None) for i in range(60)]
    rare = [(99, "111 - Fire", "999 - Rare", 1e12, None)]
    silver = spark.createDataFrame(
        usual + rare, "id int, primary_situation string, property_use string, "
        "estimated_property_loss double, estimated_contents_loss double")
    assert [(r.id, r.reason) for r in loss_anomaly_flags(silver).collect()] == [(99, "high_for_group")]


def test_losses_are_judged_by_damaged_floors(spark):
    # Losses made up for the test: small with little damage, large with extreme damage, both on homes.
    little = [(i, 10.0 ** (2 + i % 5 / 10), 1, 0, 0, None) for i in range(40)]
    extreme = [(100 + i, 10.0 ** (6 + i % 5 / 10), 2, 0, 0, 3) for i in range(40)]
    odd = [(200, 1e6, 1, 0, None, 0), (201, 5e5, 0, 0, None, 0), (202, 5e5, None, None, None, None), (203, 500.0, 0, 0, 0, 0)]
    silver = spark.createDataFrame(
        little + extreme + odd, "id int, estimated_property_loss double, number_of_floors_with_minimum_damage long, "
        "number_of_floors_with_significant_damage long, number_of_floors_with_heavy_damage long, "
        "number_of_floors_with_extreme_damage long").selectExpr(
        "*", "'111 - Fire' primary_situation", "'400 - Home' property_use", "cast(null as double) estimated_contents_loss")
    assert {(r.id, r.damage_level, r.reason) for r in loss_anomaly_flags(silver).collect()} == {
        (200, 1, "high_for_group"), (201, 0, "loss_without_damage")}


def test_many_zero_losses_do_not_make_small_ones_implausible(spark):
    """Losses made up for the test: most are zero, and 0.50 is no more than others have."""
    rows = [(i, 0.0) for i in range(80)] + [(100 + i, 0.4 + i % 5 / 10) for i in range(20)] + [(200, 9e6)]
    silver = spark.createDataFrame(rows, "id int, estimated_property_loss double").selectExpr(
        "*", "'111 - Fire' primary_situation", "'400 - Home' property_use", "cast(null as double) estimated_contents_loss")
    assert [r.id for r in loss_anomaly_flags(silver).collect()] == [200]


def test_placeholders_that_read_as_dates_of_the_feed(spark):
    spec = FeedSpec(raw_columns=("id", "incident_date"), null_tokens=("1900-01-01",), date_format="yyyy-MM-dd")
    raw = spark.createDataFrame([("1", "1900-01-01"), ("2", "2020-01-01")], "id string, incident_date string")
    assert [r.incident_date is None for r in conform_schema(raw, spec).orderBy("id").collect()] == [True, False]


def test_records_of_one_incident_match_by_its_numbers(spark):
    """Rows made up for the test: a record came again with an unreadable id, another address and no time."""
    columns = ("file_name string, line_no int, id string, incident_number string, exposure_number string, "
               "address string, alarm_dttm string, point string")
    rows = [("a", 2, "120", "12", "0", "1 Elm St", None, None), ("b", 2, "X", " 12", "00", "9 Oak St", None, None),
            ("b", 3, "121", "12", "1", "1 Elm St", None, None), ("b", 4, "Y", None, "0", None, None, None)]
    got = near_duplicates(spark.createDataFrame(rows, columns)).collect()
    assert sorted((r.file_name, r.line_no, r.group_ids) for r in got) == [("a", 2, 2), ("b", 2, 2)]


def test_records_delivered_again_are_one_node_of_the_graph(spark, monkeypatch):
    """Rows made up for the test: two ids of one incident, each delivered in fifty files."""
    seen = []
    monkeypatch.setattr(matching, "components", lambda edges, node: seen.append(edges.select(node).distinct().count()) or components(edges, node))
    got = near_duplicates(spark.range(100).selectExpr(
        "format_string('f%02d', id div 2) file_name", "id % 2 line_no", "if(id % 2 = 0, '120', 'X7') id", "'12' incident_number",
        "'0' exposure_number", "'1 Elm St' address", "string(null) alarm_dttm", "string(null) point"))
    assert {(r.match_group, r.group_ids) for r in got.collect()} == {("f00:000000000000", 2)} and got.count() == 100
    assert seen == [2]


def test_paths_with_signs_of_patterns():
    assert literal_path("file:/in/a%20b%5B1%5D.csv") == r"file:/in/a b\[1\].csv"


def test_components_of_a_chain_a_star_and_a_loop(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    links = spark.createDataFrame([*chain, (7, 1), (7, 2), (7, 3), (3, 7), (5, 5), (None, 4)], "a long, b long")
    got = {r.node: r.component for r in link_components(links).collect()}
    assert got == {**dict.fromkeys(range(100, 141), 100), **dict.fromkeys((1, 2, 3, 7), 1)}


def test_running_totals_across_ranges(spark):
    rows = [("a" if i % 3 else None, i, i * 2) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, k int, v long").repartition(5)
    got = {r.k: r.before for r in running_total(df, Scratch(spark, "test"), "v", ["k"], ["g"]).collect()}
    assert got == {k: sum(v for h, j, v in rows if h == g and j < k) for g, k, _ in rows}
