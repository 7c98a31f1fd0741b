"""Physical plan shape of the hot paths."""

from emberline.operators import reports
from emberline.plans.refresh import build_silver, gold_long
from emberline.sources.tables import input_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_refresh_plan_stays_in_the_jvm(spark, sf0001):
    silver = build_silver(input_table(spark, sf0001, "incident_rows"))
    text = plan(silver)
    assert "Python" not in text and "ArrowEval" not in text
    assert text.count("Exchange hashpartitioning") == 1
    gold = plan(gold_long(silver))
    assert "Expand" in gold and "Python" not in gold


def test_top_k_without_global_sort(spark, sf0001):
    silver = build_silver(input_table(spark, sf0001, "incident_rows"))
    text = plan(reports.smallest_keys(silver))
    assert "TakeOrderedAndProject" in text
