from pyspark.sql import functions as F

from emberline.operators import reports
from emberline.operators.position import with_position
from emberline.plans.refresh import build_silver, gold_long, split_gold
from emberline.sources.tables import input_table
from tests.helpers import duck, rows


def test_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).cast("string").alias("k"))
    got = sorted((r["position"], r["k"]) for r in with_position(df, [F.col("k")], partitions=4).collect())
    assert [p for p, _ in got] == list(range(1, 1001))
    assert [k for _, k in got] == sorted(k for _, k in got)


def test_top_groups_and_first_months(spark, sf001):
    silver = build_silver(input_table(spark, sf001, "incident_rows"))
    long = gold_long(silver).cache()
    top = reports.top_groups(long).collect()
    for dim in ("district", "battalion"):
        mine = [r for r in top if r["dimension"] == dim]
        allg = [r for r in long.collect() if r["dimension"] == dim]
        allg.sort(key=lambda r: (-r["total_incidents"], r["group_name"] is not None, r["group_name"] or ""))
        assert [(r["rank"], r["group_name"]) for r in sorted(mine, key=lambda r: r["rank"])] == \
            [(i + 1, r["group_name"]) for i, r in enumerate(allg[:10])]
    months = reports.first_months(split_gold(long)["month_totals"]).collect()
    assert [r["rank"] for r in months] == list(range(1, 11))
    assert months[0]["incident_year"] is None


def test_lookups(spark, sf001):
    raw = input_table(spark, sf001, "incident_rows")
    silver = build_silver(raw)
    ids = reports.lookup_ids(silver)
    found = reports.filter_key_in(silver, ids)
    smallest = sorted(r["id"] for r in silver.select("id").collect())[:10]
    assert sorted(r["id"] for r in found.collect()) == smallest
    cast_rows = reports.filter_cast_key_in(raw, ids).collect()
    sql = ("SELECT * FROM incident_rows WHERE CASE WHEN regexp_full_match(id, ' *[+-]?[0-9]+ *') "
           f"THEN TRY_CAST(trim(id, ' ') AS BIGINT) END IN ({', '.join(map(str, smallest + [0]))})")
    assert len(cast_rows) == len(duck(sf001, sql, ["file_name"]))
