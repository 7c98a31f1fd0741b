"""Desk reports against a comparison with every incident row."""

import random

from emberline.functions.text import plain_form
from emberline.operators.conform import conform_schema
from emberline.operators.desk_reports import match_reports
from emberline.sources.tables import input_table
from tests.test_times import clock, raw_rows


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def best_fit(report, incidents):
    address, alarm, exposure = report
    fits = []
    for key, place, second, number in incidents:
        if None in (address, alarm, place, second) or None not in (exposure, number) and exposure != number or abs(alarm - second) > 7200:
            continue
        apart = abs(alarm - second)
        if place == address or apart <= 120 and abs(len(place) - len(address)) < 3 and edits(place, address) <= 2:
            fits.append((0 if place == address else edits(place, address), apart, key))
    return min(fits, default=(None, None, None))


def compare(spark, reports, raw):
    spec_rows = conform_schema(raw).where("id != -1").select("id", "address", "alarm_dttm", "exposure_number").distinct().collect()
    incidents = [(r.id, plain_form(r.address), clock(r.alarm_dttm), r.exposure_number) for r in spec_rows]
    typed = conform_schema(raw_rows(spark, [{**r.asDict(), "file_name": str(r.report_id)} for r in reports.collect()])).collect()
    want = {int(r.file_name): best_fit((plain_form(r.address), clock(r.alarm_dttm), r.exposure_number), incidents) for r in typed}
    got = {r.report_id: (r.edits, r.seconds_apart, r.incident_id) for r in match_reports(reports, raw).collect()}
    assert got == want
    return sum(v[2] is not None for v in got.values()) / len(got)


def test_reports_of_the_desk(spark, odd):
    found = compare(spark, input_table(spark, odd, "desk_reports"), input_table(spark, odd, "incident_rows"))
    assert found > 0.5


def test_short_and_damaged_addresses(spark):
    """Addresses made up for the test, short ones too, with up to three edits each."""
    rnd = random.Random(4)
    words = ["a", "ab", "1 elm st", "12 élm street", "9", "100 ocean avenue", "101 ocean avenue"]
    time = lambda: f"2021/01/01 0{rnd.randrange(1, 4)}:{rnd.randrange(0, 60, 3):02}:{rnd.randrange(60):02} AM"

    def damaged(text):
        for _ in range(rnd.randrange(4)):
            at = rnd.randrange(len(text) + 1)
            text = text[:at] + rnd.choice(["", "x", "É", "-"]) + text[at + rnd.randrange(2):]
        return text

    rows = [{"file_name": "a", "line_no": i, "id": str(i), "address": rnd.choice(words), "alarm_dttm": time(), "exposure_number": rnd.choice([None, "0", "1"])}
            for i in range(300)]
    reports = [(i, damaged(rnd.choice(words)), time(), rnd.choice([None, "0", "NA"])) for i in range(200)] + [(900, None, time(), "0"), (901, "ab", "NA", "0")]
    compare(spark, spark.createDataFrame(reports, "report_id bigint, address string, alarm_dttm string, exposure_number string"), raw_rows(spark, rows))


def test_address_pieces_are_not_sent_whole_to_every_task(spark):
    """Even of few reports; how many pieces there are shows only when they are formed.  The reports are made up for the test."""
    reports = spark.createDataFrame([(1, "12 Oak St", "2024/01/05 01:00:00 PM", "0")], "report_id long, address string, alarm_dttm string, exposure_number string")
    raw = raw_rows(spark, [{"id": i, "address": "12 Oak Street" if i == "7" else "12 Oak St", "alarm_dttm": "2024/01/05 01:00:30 PM"} for i in ("9", "7", "8")])
    matched = match_reports(reports, raw)
    plan = matched._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "span" in line]
    assert [tuple(r) for r in matched.collect()] == [(1, 8, 0, 30)]
