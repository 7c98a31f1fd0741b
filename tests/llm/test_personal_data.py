"""Personal data against plain expressions; all addresses and numbers are made up for the test."""

import re

from pyspark.sql import functions as F

from emberline.llm import pii
from emberline.llm.spans import matches

CARD = "4539 1488 0343 6467"
TEXTS = [
    None, "", "Write to a.b@mail.example.com_c@d.org or x@y", f"Paid with {CARD}, not 4539 1488 0343 6468.", "1.2.3.4.5.6.7.8 and 256.1.1.1 or 01.002.3.255",
    "Call +1 (017) 555-7713 now, +12 or + 1 555", "é" * 50 + " ü@x.de q@x.de 10.0.0.1", "5" * 30_000, "x" * 100_000 + "@", "+1 23 " * 3_000, "a@b.cc " * 5_000,
]


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def known(text: str) -> list[tuple]:
    digits = lambda hit: re.sub("[^0-9]", "", hit)
    forms = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda hit: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda hit: all(int(p) <= 255 for p in hit.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda hit: 13 <= len(digits(hit)) <= 19 and luhn(digits(hit))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda hit: 9 <= len(digits(hit)) <= 15),
    ]
    # A run without "@" makes the plain expression for mail addresses very slow.
    return [(k, *m.span()) for k, (pattern, valid) in enumerate(forms) if k or re.search("@[A-Za-z0-9]", text)
            for m in re.finditer(pattern, text) if valid(m[0])]


def test_known_forms(spark):
    df = spark.createDataFrame([(i, t, 1, 0) for i, t in enumerate(TEXTS)] + [(None, TEXTS[2], 1, 0), (2, TEXTS[2], 1, 0)],
                               "doc_id int, text string, kind int, row int")
    got = sorted(((-1 if r.doc_id is None else r.doc_id, [tuple(x) for x in r.found]) for r in pii.personal_data(df).collect()))
    want = [(i, known(t or "")) for i, t in enumerate(TEXTS)] + [(-1, known(TEXTS[2])), (2, known(TEXTS[2]))]
    assert got == sorted(want)
    assert pii.personal_data(df.limit(0)).count() == 0


def test_numbers_of_each_kind(spark, tmp_path):
    texts = [None, "10.0.0.1 and 10.0.0.2", f"a@b.org, c@d.org, {CARD}", f"+1 (017) 555-7713 or {CARD} or 10.0.0.1 or 10.0.0.2 or 10.0.0.3"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in pii.document_personal_data(spark, str(tmp_path)).collect()}
    assert got == {0: (0, 0, 0, 0), 1: (0, 2, 0, 0), 2: (2, 0, 1, 0), 3: (0, 3, 1, 1)}


def test_contexts_find_unknown_identifiers(spark):
    """Known forms after "reach me" teach that what follows is personal, also for a pass number."""
    taught = [(i, f"Please reach me {x} today") for i, x in enumerate(
        ["a@b.org", "c@d.org", "10.1.2.3", "10.1.2.4", CARD, "+1 (017) 555-7713", "+1 (017) 555-7714", "e@f.org", "g@h.org"])]
    texts = [*taught, (20, "Or reach me PX-9920175 instead"), (21, "My order costs 1234567 coins"), (22, "My order costs z@y.org coins"),
             (23, "reach me 12 times")]
    got = {r.doc_id: [tuple(x) for x in r.found] for r in pii.personal_data(spark.createDataFrame(texts, "doc_id int, text string")).collect()}
    assert got[20] == [(4, 12, 22)] and got[21] == [] and got[22] == [(0, 15, 22)] and got[23] == []
    assert all(len(got[i]) == 1 for i, _ in taught)


def test_places_of_many_matches(spark):
    texts = ["", "1", "a1", "é1a22", "1é " * 1_000, "x", "12 " * 128, "7,"  * 129]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", F.transform(matches(F.col("t"), "[0-9]+"), lambda x: x["start"]).alias("at")).collect()
    assert all(r["at"] == [m.start() for m in re.finditer("[0-9]+", r["t"])] for r in got)
