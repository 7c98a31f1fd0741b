"""Times, loads and restored values against versions in plain Python."""

from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from emberline.functions.cleaning import clock_seconds
from emberline.operators.times import peak_load, response_times
from emberline.plans.refresh import build_silver
from emberline.plans.restored import recover_dates, restore_ids
from emberline.sources.tables import input_table, read_table, scratch_path
from emberline.spec import RAW_COLUMNS

START = datetime(1970, 1, 1)


def clock(text):
    """Seconds of a clock text that reads back as it was written."""
    try:
        moment = datetime.strptime(text or "", "%Y/%m/%d %I:%M:%S %p")
    except ValueError:
        return None
    return int((moment - START).total_seconds()) if moment.strftime("%Y/%m/%d %I:%M:%S %p") == text else None


def test_clock(spark):
    texts = ["2021/03/28 02:30:00 AM", "2020/02/29 12:00:00 AM", "2021/02/29 12:00:00 PM", "2021/01/01 13:00:00 PM", "2021/01/01 00:10:00 AM",
             "2021/1/01 01:00:00 AM", " 2021/01/01 01:00:00 AM", "2021/01/01 12:59:59 PM", "2021/01/01 01:60:00 PM", "1969/12/31 11:59:59 PM", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", clock_seconds("t").alias("s"))
    assert all(r.s == clock(r.t) for r in df.collect())


def test_response_times(spark, odd):
    silver = build_silver(input_table(spark, odd, "incident_rows"))
    groups = defaultdict(list)
    for r in silver.select("battalion", "incident_date", "alarm_dttm", "arrival_dttm").collect():
        a, b = clock(r.alarm_dttm), clock(r.arrival_dttm)
        d = r.incident_date
        groups[r.battalion, d and d.year, d and d.month].append(b - a if None not in (a, b) and b >= a else None)
    want = {}
    for key, taken in groups.items():
        timed = sorted(t for t in taken if t is not None)
        at = lambda p: timed[-(-len(timed) * p // 100) - 1] if timed else None
        want[key] = (len(taken), len(timed), at(50), at(90))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in response_times(silver).collect()}
    assert got == want and any(v[2] is None for v in want.values())


def loads(rows):
    """Count the open incidents at every second at which one begins, and at each New Year."""
    out, spans = {}, defaultdict(list)
    for battalion, alarm, close in rows:
        if None not in (alarm, close) and close > alarm:
            spans[battalion].append((alarm, close))
    year = lambda s: (START + timedelta(seconds=s)).year
    for battalion, held in spans.items():
        for y in range(min(year(a) for a, _ in held), max(year(c - 1) for _, c in held) + 1):
            lo, hi = (int((datetime(z, 1, 1) - START).total_seconds()) for z in (y, y + 1))
            inside = [(a, c) for a, c in held if a < hi and c > lo]
            if inside:
                count = {s: sum(a <= s < c for a, c in inside) for s in {lo, *(a for a, _ in inside if a >= lo)}}
                peak = max(count.values())
                out[battalion, y] = (len(inside), peak, min(s for s, n in count.items() if n == peak))
    return out


def test_peak_load(spark, odd):
    """Real rows, and made-up ones over New Year, back to back and across a whole year."""
    rows = [("b", *x) for x in [
        ("2020/12/31 11:00:00 PM", "2021/01/01 01:00:00 AM"), ("2021/01/01 12:00:00 AM", "2021/01/01 12:30:00 AM"),
        ("2021/05/01 01:00:00 PM", "2021/05/01 02:00:00 PM"), ("2021/05/01 02:00:00 PM", "2021/05/01 03:00:00 PM"),
        ("2021/12/31 11:00:00 PM", "2022/01/01 12:00:00 AM"), ("2021/06/01 02:00:00 PM", "2021/06/01 02:00:00 PM")]]
    rows += [(None, "2018/12/31 11:00:00 PM", "2020/01/01 12:00:01 AM"), ("c", "2020/01/01 01:00:00 AM", None)]
    silver = build_silver(input_table(spark, odd, "incident_rows")).select("battalion", "alarm_dttm", "close_dttm")
    for df in (spark.createDataFrame(rows, silver.schema), silver):
        got = {(r.battalion, r.load_year): (r.open_incidents, r.peak, r.s) for r in peak_load(df).withColumn("s", F.unix_seconds("peak_at")).collect()}
        assert got == loads([(r[0], clock(r[1]), clock(r[2])) for r in df.collect()])


def raw_rows(spark, rows):
    """Made-up raw rows: file name, line number and some columns."""
    columns = ["file_name", "line_no", *RAW_COLUMNS]
    return spark.createDataFrame([[r.get(c) for c in columns] for r in rows],
                                 ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in columns))


def test_restored_ids(spark):
    def row(line, key, number, exposure):
        return {"file_name": "a.csv", "line_no": line, "id": key, "incident_number": number, "exposure_number": exposure}

    raw = raw_rows(spark, [row(2, "70", "7", "0"), row(3, "X70", " 7", "0"), row(4, None, "7", "1"), row(5, "NA", "7", "12"), row(6, "-1", "8", "0"),
                           row(7, "#1", "922337203685477580", "8"), row(8, "90.0", "9", None), row(9, "71", "7", "1"), row(10, "", "922337203685477580", "7")])
    out = scratch_path(spark, "restored")
    got = {r.id: (r.line_no, r.id_restored) for r in restore_ids(raw, out).collect()}
    assert got == {70: (3, True), 71: (9, False), -1: (8, False), 2**63 - 1: (10, True)}
    assert tuple(read_table(spark, f"{out}/counts").first()) == (3, 4)


def test_recovered_dates(spark, odd):
    texts = ["2021/02/03", " 2021/2/3 ", "2021-02-03", "02/03/2021", "2021/02/30", "03/02/21", "NA", None, "2021/2/30", "13/01/2021", "2021-2-3"]
    raw = raw_rows(spark, [{"file_name": "a", "line_no": i, "id": str(i), "incident_date": t} for i, t in enumerate(texts)])
    out = scratch_path(spark, "dates")
    got = {r.id: (r.incident_date and r.incident_date.isoformat(), r.date_format) for r in recover_dates(raw, out).collect()}
    day = "2021-02-03"
    assert got == {0: (day, "yyyy/MM/dd"), 1: (day, "yyyy/M/d"), 2: (day, "yyyy-MM-dd"), 3: (day, "MM/dd/yyyy"), **{i: (None, None) for i in range(4, 11)}}
    months = {(r.incident_year, r.incident_month): r.total_incidents for r in read_table(spark, f"{out}/month_totals").collect()}
    assert months == {(2021, 2): 4, (None, None): 7}
    raw = input_table(spark, odd, "incident_rows")
    both = build_silver(raw).select("id", F.col("incident_date").alias("strict")).join(recover_dates(raw, scratch_path(spark, "dates")), "id")
    assert both.where("strict IS NOT NULL AND NOT strict <=> incident_date").count() == 0 and both.where("strict IS NULL AND incident_date IS NOT NULL").count() > 0
