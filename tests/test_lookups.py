"""Previews, orderings, spellings and past states on rows made up for the test or given ones."""

from collections import defaultdict

from pyspark.sql import functions as F
from emberline.operators import compare, reports
from emberline.operators.approx import approx_distinct_ids_by_month, approx_loss_quantiles_by_district, heavy_districts
from emberline.operators.conform import conform_schema
from emberline.plans.refresh import build_silver, gold_long
from emberline.sources.tables import input_table
from tests.test_times import raw_rows


def test_preview_and_order(spark):
    raw = raw_rows(spark, [{"file_name": "a", "line_no": i, "id": k} for i, k in enumerate(["10", "9", " 9", "X", None, "2", "10"])])
    assert reports.preview(raw, 5).count() == 5 and reports.preview(raw, 5).columns == raw.columns
    got = sorted((r.side, r.position, r.id_text) for r in reports.sort_keys(raw, build_silver(raw)).collect())
    typed = [("typed", i, k) for i, k in enumerate(["-1", "2", "9", "10"], 1)]
    assert got == [("raw", i, k) for i, k in enumerate([" 9", "10", "2", "9", "X"], 1)] + typed


def test_reconciliation_sees_a_lost_row(spark, odd):
    # A total that is no number would hide the other losses of its group.
    numbers = " AND ".join(f"NOT isnan(coalesce({c}, 0))" for c in ("estimated_property_loss", "estimated_contents_loss"))
    silver = build_silver(input_table(spark, odd, "incident_rows")).where(numbers).cache()
    told = compare.reconciliation(silver, gold_long(silver)).collect()
    assert len(told) == 3 and all(r.ok for r in told)
    broken = compare.reconciliation(silver, gold_long(silver.where("battalion IS NOT NULL"))).collect()
    assert len(broken) == 3 and not any(r.ok for r in broken)


def test_estimates_are_close(spark, odd):
    typed = conform_schema(input_table(spark, odd, "incident_rows"))
    exact = {(r[0], r[1]): r[2] for r in typed.where("id != -1").groupBy(F.year("incident_date"), F.month("incident_date")).agg(F.count_distinct("id")).collect()}
    for r in approx_distinct_ids_by_month(typed).collect():
        assert abs(r[2] - exact[r[0], r[1]]) <= max(2, 0.1 * exact[r[0], r[1]])
    losses, rows = defaultdict(list), defaultdict(int)
    for r in typed.select("neighborhood_district", "estimated_property_loss").collect():
        rows[r[0]] += 1
        if r[1] is not None and r[1] == r[1]:
            losses[r[0]].append(r[1])
    got = {r.district_name: (r.loss_values, r.p50, r.p90) for r in approx_loss_quantiles_by_district(typed).collect()}
    at = lambda values, percent: sorted(values)[-(-len(values) * percent // 100) - 1]
    assert got == {d: (len(v), at(v, 50), at(v, 90)) for d, v in losses.items()}
    large = {d: n for d, n in rows.items() if d is not None and n >= 0.02 * sum(rows.values())}
    assert large and {r.district_name: r.approx_rows for r in heavy_districts(typed).collect()} == large
