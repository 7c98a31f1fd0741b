"""Quality reports compared with their DuckDB statements."""

import math

import duckdb
import pytest

from emberline import reference_sql
from emberline.operators import reports
from emberline.operators.aggregate import totals_by_month_district
from emberline.plans.refresh import build_silver, gold_long, split_gold
from emberline.sources.tables import input_table


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def bag(items):
    return sorted((tuple(norm(x) for x in r) for r in items), key=repr)


REPORTS = {
    "totals_by_month_district": (lambda raw: totals_by_month_district(build_silver(raw)), reference_sql.on_latest),
    "top_groups": (lambda raw: reports.top_groups(gold_long(build_silver(raw))), reference_sql.on_totals),
    "first_months": (lambda raw: reports.first_months(split_gold(gold_long(build_silver(raw)))["month_totals"]),
                     reference_sql.on_totals),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_reports_match_sql(spark, odd, name):
    build, compose = REPORTS[name]
    got = build(input_table(spark, odd, "incident_rows"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW incident_rows AS SELECT * FROM '{odd}/incident_rows.parquet'")
    want = con.sql(f"SELECT {', '.join(got.columns)} FROM ({compose(name)})").fetchall()
    assert bag(got.collect()) == bag(want)


def test_change_set_matches_sql(spark, odd):
    from emberline.operators.compare import change_set
    got = change_set(input_table(spark, odd, "incident_snapshot"),
                     build_silver(input_table(spark, odd, "incident_rows")))
    con = duckdb.connect()
    for t in ("incident_rows", "incident_snapshot"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{odd}/{t}.parquet'")
    want = con.sql(f"SELECT id, change, changed_columns FROM ({reference_sql.on_latest('silver_change_set')})").fetchall()
    assert bag(got.collect()) == bag(want)
