import os
import tempfile
import warnings

from dataclasses import replace

import pytest

from emberline.sources import ingest, landing
from emberline.sources.recovery import read_recovered, recover_drifted_files
from emberline.sources.tables import Scratch, scratch_path
from emberline.spec import CsvDialect, FeedSpec

TWO = FeedSpec(raw_columns=("k", "v_w"), type_map={}, key="k")


def write(path, text, mtime=None):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def test_inventory(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        assert landing.list_landing_files(spark, folder).count() == 0
    assert any("empty" in str(w.message) for w in caught)
    write(f"{folder}/a.csv", "k,v w\n1,2\n")
    write(f"{folder}/empty.csv", "")
    write(f"{folder}/.hidden", "x")
    os.makedirs(f"{folder}/sub")
    got = {r["file_name"]: r["size_bytes"] for r in landing.list_landing_files(spark, folder).collect()}
    assert got == {"a.csv": 10, "empty.csv": 0}
    with pytest.raises(landing.LandingFolderError):
        landing.list_landing_files(spark, f"{folder}/missing")


def test_header_check(spark):
    headers = spark.createDataFrame([
        ("a.csv", "k,v w,x"), ("b.csv", "﻿k,v w,x"), ("c.csv", "v w,k,x"),
        ("d.csv", "k,v w"), ("e.csv", "k,v w,x,y"), ("f.csv", None), ("g.csv", "k,v w,x"),
    ], "file_name string, header_line string")
    got = {r["file_name"]: (r["conforms"], r["missing"], r["extra"]) for r in landing.check_headers(headers).collect()}
    assert got["a.csv"] == (True, [], []) and got["b.csv"] == (True, [], [])
    assert got["c.csv"] == (False, [], [])
    assert got["d.csv"] == (False, ["x"], [])
    assert got["e.csv"] == (False, [], ["y"])
    assert got["f.csv"] == (False, ["k", "v w", "x"], [])


def test_file_arrival_sequence(spark):
    """Files land one step at a time; each step ingests with one checkpoint."""
    spec = TWO
    folder = tempfile.mkdtemp(prefix="landing-")
    paths = ingest.IngestPaths.under(folder, scratch_path(spark, "ingest-test"))
    header = ["k", "v w"]

    def run():
        ingest.ingest_new_files(spark, paths, header, spec)
        return ingest.read_raw(spark, paths, spec)

    write(f"{folder}/a.csv", 'k,v w\n1," x"\n2,"y,z"\n')
    assert run().count() == 2
    assert run().count() == 2
    write(f"{folder}/b.csv", 'k,v w\n1," x"\n2,"y,z"\n')
    got = run()
    assert got.count() == 4
    assert sorted(r["v_w"] for r in got.collect()) == [" x", " x", "y,z", "y,z"]
    assert sorted(r["line_no"] for r in got.where("file_name = 'b.csv'").collect()) == [2, 3]
    write(f"{folder}/a.csv", 'k,v w\n1," x"\n2,"y,z"\n3,q\n')
    assert run().count() == 4
    write(f"{folder}/old.csv", "k,v w\n5,old\n", mtime=978307200)  # modified in 2001
    assert run().count() == 5
    write(f"{folder}/bad.csv", "v w,k\n6,bad\n")
    assert run().count() == 5
    assert [r["file_name"] for r in ingest.read_rejected(spark, paths).collect()] == ["bad.csv"]


def test_scan_rejects_wrong_header(spark):
    spec = TWO
    folder = tempfile.mkdtemp(prefix="landing-")
    write(f"{folder}/a.csv", "k,v w\n1,\n")
    got = landing.scan_csv_strings(spark, folder, ["k", "v w"], spec).collect()
    assert [(r["k"], r["v_w"]) for r in got] == [("1", None)]
    write(f"{folder}/b.csv", "v w,k\n1,2\n")
    with pytest.raises(Exception, match="CSV header|MALFORMED"):
        landing.scan_csv_strings(spark, folder, ["k", "v w"], spec).collect()


def test_raw_table_before_the_first_load(spark):
    raw = ingest.read_raw(spark, ingest.IngestPaths.under("/unused", scratch_path(spark, "never-loaded")))
    assert raw.count() == 0 and raw.columns[:2] == ["file_name", "line_no"]


def test_scan_keeps_values_as_written(spark):
    """A byte-order mark, quoted line breaks, commas and quotes are no damage; a record that lacks a field is."""
    folder = tempfile.mkdtemp(prefix="landing-")
    write(f"{folder}/a.csv", '﻿k,v w\n1,"a\nb, ""c"""\n" 2",""\n')
    got = landing.scan_csv_strings(spark, folder, ["k", "v w"], TWO).collect()
    assert [tuple(r) for r in got] == [("1", 'a\nb, "c"'), (" 2", None)]
    write(f"{folder}/b.csv", "k,v w\n1\n")
    with pytest.raises(Exception, match="CSV header|MALFORMED"):
        landing.scan_csv_strings(spark, folder, ["k", "v w"], TWO).collect()


def test_ingest_reports_what_it_does_not_load(spark):
    """Files made up to break each rule once."""
    folder = tempfile.mkdtemp(prefix="landing-")
    paths = ingest.IngestPaths.under(folder, scratch_path(spark, "ingest-test"))
    write(f"{folder}/good.csv", '﻿k,v w\n1,"two\nlines"\n2\n3,c,d\n4,"x ""y"""\n,\n')
    write(f"{folder}/empty.csv", "")
    write(f"{folder}/only_header.csv", "k,v w\n")
    write(f"{folder}/only_bad_header.csv", "k,v w,new\n")
    write(f"{folder}/lacks.csv", "k\n1\n")
    write(f"{folder}/swapped 1+1%.csv", "v w,k\nb,2\n")
    for _ in range(2):
        ingest.ingest_new_files(spark, paths, ["k", "v w"], TWO)
        got = sorted((tuple(r) for r in ingest.read_raw(spark, paths, TWO).collect()), key=repr)
        assert got == [("good.csv", 2, "1", "two\nlines"), ("good.csv", 5, "4", 'x "y"'), ("good.csv", 6, None, None)]
        assert sorted(tuple(r) for r in ingest.read_broken(spark, paths).collect()) == [("good.csv", 3, "2"), ("good.csv", 4, "3,c,d")]
        assert {r.file_name: r.reason for r in ingest.read_rejected(spark, paths).collect()} == {
            "empty.csv": "no header", "only_bad_header.csv": "extra: new", "lacks.csv": "missing: v w",
            "swapped 1+1%.csv": "columns out of order"}
    for _ in range(2):
        recover_drifted_files(spark, paths, TWO)
        raw = ingest.read_raw(spark, paths, TWO).where("file_name != 'good.csv'")
        assert sorted(tuple(r) for r in raw.collect()) == [("lacks.csv", 2, "1", None), ("swapped 1+1%.csv", 2, "2", "b")]
        told = {r.file_name: (r.recovered, r.missing, r.dropped) for r in read_recovered(spark, paths).collect()}
        assert told == {"empty.csv": (False, ["k", "v_w"], []), "only_bad_header.csv": (True, [], ["new"]),
                        "lacks.csv": (True, ["v_w"], []), "swapped 1+1%.csv": (True, [], [])}
    write(f"{folder}/later.csv", "K,new,v w\n1,2,3\n")
    write(f"{folder}/twice.csv", "k,v w,V_W\n1,2,3\n")
    ingest.ingest_new_files(spark, paths, ["k", "v w"], TWO)
    recover_drifted_files(spark, paths, TWO)
    told = {r.file_name: r.recovered for r in read_recovered(spark, paths).collect()}
    write(f"{folder}/x[1].csv", "k,v w\n")
    with pytest.raises(landing.LandingFolderError):
        ingest.ingest_new_files(spark, paths, ["k", "v w"], TWO)
    assert told["later.csv"] and not told["twice.csv"]
    assert ingest.read_raw(spark, paths, TWO).where("file_name = 'later.csv'").select("k", "v_w").collect() == [("1", "3")]


def test_records_are_numbered_without_a_shuffle(spark, tmp_path):
    write(f"{tmp_path}/a.csv", "k,v w\n1,2\n3,4\n")
    write(f"{tmp_path}/b.csv", "k,v w\n5,6\n")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    # As with a table too large to be sent to every task.
    spark.conf.set(key, "-1")
    scratch = Scratch(spark, "numbered")
    try:
        records = spark.read.schema(ingest.record_schema(["k", "v_w"])).options(**ingest.record_options(TWO)).csv(str(tmp_path))
        parsed = ingest.parsed_records(records.select("*", "_metadata"), ["k", "v_w"], ["k", "v w"], TWO, scratch)
        assert "hashpartitioning" not in parsed._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.file_name, r.line_no, r.k) for r in parsed.where("conforms").collect()) == [
            ("a.csv", 1, "k"), ("a.csv", 2, "1"), ("a.csv", 3, "3"), ("b.csv", 1, "k"), ("b.csv", 2, "5")]
    finally:
        spark.conf.set(key, before)
        scratch.drop_all()


def test_only_files_with_odd_lines_are_read_whole(spark, tmp_path):
    """Files made up for the test; those named whole hold something that a reader of single lines takes otherwise."""
    texts = {"plain": 'k,v w\n1,"a ""b"", c"\n"",""\n2,\n"""x","y"""\n\n', "whole_break": 'k,v w\n1,"a\nb"\n',
             "whole_inch": 'k,v w\n5",a,"two\nlines",6",b\n', "marked": '\ufeff"k",v w\n', "whole_return": "k,v w\r\n1,2\r\n",
             "whole_blank": "k,v w\n \t\n"}
    for name, text in texts.items():
        write(f"{tmp_path}/{name}.csv", text)
    files = [f"file://{tmp_path}/{name}.csv" for name in texts]
    whole = ingest.undivided_files(spark, files, TWO)
    assert {f.split("/")[-1] for f in whole} == {f"{name}.csv" for name in texts if name.startswith("whole")}


def test_a_large_file_is_split_and_numbered(spark, tmp_path):
    write(f"{tmp_path}/a.csv", '\ufeff"k",v w\n' + "".join(f'{i},"v, {i}"\n' for i in range(2000)))
    key, scratch = "spark.sql.files.maxPartitionBytes", Scratch(spark, "split")
    before = spark.conf.get(key)
    spark.conf.set(key, "4096")
    try:
        records = ingest.read_records(spark, [f"file://{tmp_path}/a.csv"], ["k", "v_w"], TWO)
        assert records.rdd.getNumPartitions() > 4
        parsed = ingest.parsed_records(records, ["k", "v_w"], ["k", "v w"], TWO, scratch).where("conforms AND line_no > 1")
        assert sorted((r.line_no, r.k, r.v_w) for r in parsed.collect()) == [(i + 2, str(i), f"v, {i}") for i in range(2000)]
    finally:
        spark.conf.set(key, before)
        scratch.drop_all()


def test_feeds_with_dialects_share_the_raw_table(spark):
    root = scratch_path(spark, "feeds-test")
    for feed, sep in {"commas": ",", "tabs": "\t", "pipes": "|"}.items():
        folder = tempfile.mkdtemp(prefix="landing-")
        write(f"{folder}/{feed}.csv", f"'k'{sep}'v w'\n'{feed}'{sep}'a{sep}\n''b'''\n")
        spec = replace(TWO, csv=CsvDialect(delimiter=sep, quote="'", escape="'"))
        paths = ingest.IngestPaths.under(folder, root, feed)
        for _ in range(2):
            ingest.ingest_new_files(spark, paths, ["k", "v w"], spec)
    assert sorted(tuple(r)[2:] for r in ingest.read_raw(spark, paths, TWO).collect()) == [
        ("commas", "a,\n'b'"), ("pipes", "a|\n'b'"), ("tabs", "a\t\n'b'")]
