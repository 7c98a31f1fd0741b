from emberline.operators.graph import components
from emberline.plans.refresh import build_silver, gold_long


def test_components_follow_chains(spark):
    edges = spark.createDataFrame(
        [(5, "a"), (3, "a"), (3, "b"), (9, "b"), (9, "c"), (1, "c"), (7, None), (8, "d")],
        "id bigint, value string")
    got = {r["id"]: (r["component"], r["component_size"]) for r in components(edges).collect()}
    assert got == {5: (1, 4), 3: (1, 4), 9: (1, 4), 1: (1, 4), 7: (7, 1), 8: (8, 1)}
