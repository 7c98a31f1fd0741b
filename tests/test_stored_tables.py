"""Tables that are replaced, folded into and read as of earlier files."""

import os

import pytest
from pyspark.sql import functions as F
from emberline.plans.refresh import build_silver, gold_long
from emberline.sources.tables import complete_copies, publish, read_table, scratch_path


def test_a_table_keeps_two_copies(spark):
    table = scratch_path(spark, "copies")
    assert read_table(spark, table) is None
    for run in range(1, 5):
        before = read_table(spark, table)
        publish(spark.range(run * 10), table)
        assert read_table(spark, table).count() == run * 10
        assert len(complete_copies(spark, table)) == min(run, 2)
        # Whoever opened the table before the run reads all of that copy.
        assert before is None or before.count() == run * 10 - 10
    with pytest.raises(Exception, match="made up"):
        publish(spark.range(9).select(F.raise_error(F.lit("made up for the test"))), table)
    assert read_table(spark, table).count() == 40
    publish(read_table(spark, table).where("id < 5"), table)
    assert read_table(spark, table).count() == 5 and len(complete_copies(spark, table)) == 2
