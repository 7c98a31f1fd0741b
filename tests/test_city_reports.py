"""Withdrawn files, completion of months and hotspots against versions in plain Python."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emberline.operators.completion import month_completion
from emberline.operators.conform import conform_schema
from emberline.operators.hotspots import hotspots
from emberline.plans.refresh import build_silver, gold_long
from emberline.plans.withdrawal import StoredLayers
from emberline.sources.tables import input_table, read_table, scratch_path
from tests.helpers import rows
from tests.test_times import raw_rows


def test_withdrawal(spark, odd):
    raw = input_table(spark, odd, "incident_rows")
    files = sorted(r[0] for r in raw.select("file_name").distinct().collect())
    layers = StoredLayers(spark, scratch_path(spark, "layers"))
    layers.load(raw)
    left = raw
    for file in (files[1], files[-1]):
        before = {r.id: r.file_name for r in layers.silver.read(spark).collect()}
        told = {r.id: (r.outcome, r.now_file, r.now_line) for r in layers.withdraw(file).collect()}
        left = left.where(F.col("file_name") != file)
        want = build_silver(left)
        now = {r.id: (r.file_name, r.line_no) for r in want.collect()}
        assert told == {i: ("restored", *now[i]) if i in now else ("removed", None, None) for i, f in before.items() if f == file}
        cols = [c for c in want.columns if c != "silver_loaded_at"]
        assert rows(layers.silver.read(spark), cols) == rows(want, cols)
        assert rows(layers.raw.read(spark), raw.columns) == rows(left)
        assert rows(read_table(spark, layers.gold)) == rows(gold_long(want))
    layers.load(raw)
    assert layers.raw.read(spark).count() == left.count()


def test_month_completion(spark, odd):
    raw, landing = input_table(spark, odd, "incident_rows"), input_table(spark, odd, "landing_files")
    silver = build_silver(raw)
    number = lambda d: d.year * 12 + d.month - 1
    delivered = {r.file_name: r.s for r in landing.select("file_name", F.date_format("delivered_at", "yyyy-MM-dd").alias("s")).collect()}
    delivered = {f: number(datetime.fromisoformat(s)) for f, s in delivered.items()}
    first, last = min(delivered.values()), max(delivered.values())
    came = defaultdict(lambda: 10**9)
    for r in conform_schema(raw).select("id", "file_name").collect():
        came[r.id] = min(came[r.id], delivered.get(r.file_name, 10**9))
    delays = [(number(r.incident_date), max(0, came[r.id] - number(r.incident_date))) for r in silver.collect()
              if r.incident_date and r.id != -1 and came[r.id] < 10**9]

    def count(d, months):
        return sum(1 for m, delay in delays if m in months and delay <= d)

    def growth(d):
        months = range(first, last - d + 1)
        return count(d, months) / count(d - 1, months) if count(d - 1, months) else 1.0

    factors = {d: growth(d) for d in range(1, last - first + 1)}
    reported = Counter(m for m, _ in delays if first <= m <= last)
    got = {r.incident_year * 12 + r.incident_month - 1: (r.reported, r.expected) for r in month_completion(raw, silver, landing).collect()}
    assert got.keys() == reported.keys() and len(got) > 3
    for m, (n, expected) in got.items():
        assert n == reported[m] and expected == pytest.approx(n * math.prod(factors[d] for d in range(last - m + 1, last - first + 1)))
    assert month_completion(raw, silver, landing.limit(0)).count() == 0


def scores(points):
    """Cells, their counts and scores, straight from the definition."""
    values = defaultdict(Counter)
    for year, x, y in points:
        values[year][math.floor(Decimal(x) / Decimal("0.005")), math.floor(Decimal(y) / Decimal("0.005"))] += 1
    city = {c for v in values.values() for c in v}
    n, out = len(city), {}
    for year, v in values.items():
        mean = sum(v.values()) / n
        s = math.sqrt(sum((v[c] - mean) ** 2 for c in city) / n)
        for x, y in city:
            near = [(x + i, y + j) for i in (-1, 0, 1) for j in (-1, 0, 1) if (x + i, y + j) in city]
            w = len(near)
            score = None if s < 1e-12 or w == n else (sum(v[c] for c in near) - w * mean) / (s * math.sqrt((n * w - w * w) / (n - 1)))
            out[year, x, y] = (v[x, y], score)
    return out


def test_hotspots(spark, odd):
    """Real rows, and made-up points on the edges of cells and of the map."""
    edges = ["POINT (-122.405 37.78)", "POINT (-122.4050001 37.7849999999999999999999)", "POINT (-122.4 37.785)", "POINT (0 -0.0)", "POINT (-0.001 0)",
             "POINT (180.0001 1)", "POINT (180 90)", "POINT (1 90.0000001)", "POINT (1e2 3)", "POINT (1 2) ", "POINT (1, 2)", None, "POINT (-122.410 37.78)"]
    made = raw_rows(spark, [{"file_name": "a", "line_no": i, "id": str(i), "incident_date": f"202{i % 2}/01/01", "point": p} for i, p in enumerate(edges * 3)])
    for raw in (made, made.where("line_no = 0"), made.limit(0), input_table(spark, odd, "incident_rows")):
        silver = build_silver(raw)
        points = []
        for r in silver.collect():
            x, y = (r.point or "").removeprefix("POINT (").removesuffix(")").split(" ") if (r.point or "").count(" ") == 2 else ("", "")
            if r.incident_date and r.point == f"POINT ({x} {y})" and all(set(v) <= set("-.0123456789") and v for v in (x, y)) \
                    and abs(Decimal(x)) <= 180 and abs(Decimal(y)) <= 90:
                points.append((r.incident_date.year, x, y))
        got = {tuple(r)[:3]: (r.incidents, r.score) for r in hotspots(silver).collect()}
        want = scores(points)
        assert got.keys() == want.keys()
        assert all(got[k][0] == n and got[k][1] == (score if score is None else pytest.approx(score, abs=2e-6)) for k, (n, score) in want.items())
