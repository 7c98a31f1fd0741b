import datetime as dt

from pyspark.sql import functions as F

from emberline.functions.cleaning import parse_date_strict, standardize_nulls, try_bigint, try_double


def values(spark, items):
    return spark.createDataFrame([(v,) for v in items], "v string")


def test_bigint_strict(spark):
    items = ["12", " 12 ", "+12", "007", "-3", "1.0", "1.5", "1e3", "0x10", "1_000", "1,000", "NA", "",
             "9223372036854775808", "\t12", "12x", None]
    got = [r[0] for r in values(spark, items).select(try_bigint("v")).collect()]
    assert got == [12, 12, 12, 7, -3, None, None, None, None, None, None, None, None, None, None, None, None]


def test_double_strict(spark):
    items = [" 1.5 ", "1e3", "NaN", "Infinity", "-Infinity", "1,000", "$5", "NA", "5d", "1_000", "inf", "-0",
             "1500e0", "3 units", None]
    got = [r[0] for r in values(spark, items).select(try_double("v")).collect()]
    assert got[0] == 1.5 and got[1] == 1000.0 and got[2] != got[2]
    assert got[3] == float("inf") and got[4] == float("-inf")
    assert got[5:12] == [None, None, None, None, None, None, -0.0]
    assert got[12] == 1500.0 and got[13] is None and got[14] is None


def test_date_strict(spark):
    items = ["2020/01/05", "2020/1/5", " 2020/01/05", "2020/01/05 ", "2020/02/30", "2020-01-05",
             "2020/01/05 10:00", "01/05/2020", None]
    got = [r[0] for r in values(spark, items).select(parse_date_strict("v")).collect()]
    assert got == [dt.date(2020, 1, 5)] + [None] * 8


def test_placeholders(spark):
    items = ["NA", " None ", "N None", "N - None", "N None present", "N -Not present", "null",
             "UU - Undetermined", "", "  ", "NULL", "N/A", "\tNA", "none", "N - Not present", " kept ", None]
    got = [r[0] for r in values(spark, items).select(standardize_nulls(F.col("v"))).collect()]
    assert got[:10] == [None] * 10
    assert got[10:] == ["NULL", "N/A", "\tNA", "none", "N - Not present", " kept ", None]
