"""Each operator against a brute-force version over small rows made up for the test."""

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from emberline.llm import (decontamination, lines, mixing, quality, secrets, sharding, simhash, substrings, tokens, warc)

SPACE = " \t\n\x0b\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def make_texts() -> list[str | None]:
    rnd = random.Random(3)
    stock = ["the", "of", "und", "été", "Haus", "réseau,", "river", "stone.", "and", "la", "Ärger", "tree"]
    words = lambda n: " ".join(rnd.choice(stock) + ("" if rnd.random() < 0.7 else str(rnd.randrange(99))) for _ in range(n))
    shared = words(30)
    out = [words(rnd.randrange(3, 120)) for _ in range(40)]
    out += [f"{words(9)}\n{shared}\n{words(12)}" for _ in range(12)] + [out[0]] * 5
    out += [words(70) + "\n" + "Share this page.\nShare this page.", None, None, "", " \n ", "one", "x" * 49, "x" * 50, "x" * 300]
    return [*out, words(9000), "\t The\x0bend of it\n", out[1] + " more"]


TEXTS = make_texts()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, shard int, line string, start int"


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i * 3, t, "en", [None, "a", "b", "b", "c"][i % 5], len(t or ""), -1, -1, "x", -1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_simhash_groups(docs, empty):
    def fingerprint(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    want = {i * 3: fingerprint(t) for i, t in enumerate(TEXTS)}
    group = {k: k for k in want}
    for _ in want:
        group = {k: min(group[j] for j in want if (want[j] ^ want[k]).bit_count() <= 4) for k in want}
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.simhash_groups(docs).collect()}
    assert got == {k: (want[k], group[k]) for k in want}
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {k for k in want if group[k] == k}
    assert simhash.simhash_groups(empty).count() == 0


@pytest.mark.parametrize("radius", [3, 4])
def test_every_pair_within_the_radius_is_connected(spark, radius):
    rnd = random.Random(radius)
    prints = {rnd.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        prints |= {p ^ sum(1 << b for b in rnd.sample(range(64), rnd.randrange(1, 6))) for _ in range(4)}
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), radius, 10**9).collect()
    near = lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= radius
    label = {p: p for p in signed}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    for a, b in links:
        label[root(a)] = root(b)
    assert all(root(a) == root(b) for a in signed for b in signed if near(a, b))


def test_repeated_passages(docs, empty):
    seen, want = set(), {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        own, gone = [data[k:k + 50] for k in range(len(data) - 49)], bytearray(len(data))
        for k, s in enumerate(own):
            if s in seen:
                gone[k:k + 50] = b"\1" * 50
        seen.update(own)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i * 3] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)
    got = {r[0]: (*r[1:4], bytes(r.kept)) for r in substrings.without_repeats(docs).collect()}
    assert got == want and sum(w[1] for w in want.values()) > 1000
    assert substrings.without_repeats(empty).count() == 0


def test_suffix_order_equals_plain_sorting():
    rnd = np.random.default_rng(5)
    strings = rnd.integers(97, 99, (400, substrings.LENGTH), np.uint8)
    strings[100:300, :40] = strings[0, :40]
    strings[350:] = strings[:50]
    order, group = substrings.trie_sorted(strings, *substrings.multikey_sorted(strings, np.zeros(400, np.uint64)))
    rows = [strings[i].tobytes() for i in order]
    assert rows == sorted(rows)
    assert [a == b for a, b in zip(group, group[1:])] == [a == b for a, b in zip(rows, rows[1:])]


def test_mix_reaches_its_targets(docs, empty, spark):
    sizes = {i * 3: len(WORD.findall(t or "")) for i, t in enumerate(TEXTS)}
    laid, targets, pieces = mixing.taken_pieces(docs, mixing.Scratch(spark, "test"), block_words=8)
    assert {r.doc_id: r["size"] for r in laid.collect()} == sizes
    goal = {r.source: r.target for r in targets.collect()}
    assert sum(goal.values()) == pytest.approx(sum(sizes.values()))
    taken = {r.doc_id: r.n for r in pieces.groupBy("doc_id").agg(F.sum("words").alias("n")).collect()}
    assert all(n <= 3 * sizes[d] for d, n in taken.items())
    source = {i * 3: [None, "a", "b", "b", "c"][i % 5] for i in range(len(TEXTS))}
    for s, target in goal.items():
        assert sum(n for d, n in taken.items() if source[d] == s) == pytest.approx(target, abs=16)
    mixed = mixing.mixed_documents(docs)
    counts = mixed.groupBy("doc_id").agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD))).alias("n"))
    _, _, drawn = mixing.taken_pieces(docs, mixing.Scratch(spark, "test"))
    assert {r.doc_id: r.n for r in counts.collect()} == {
        r.doc_id: r.n for r in drawn.groupBy("doc_id").agg(F.sum("words").alias("n")).collect()}
    assert mixed.columns == docs.columns and mixing.mixed_documents(empty).count() == 0


def test_mix_tells_the_words_of_each_shard(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 4)
    rows = [(i, f"w{i} " * 300, "ab"[i % 2]) for i in range(8)] + [(8, None, "a"), (None, "x " * 200, "b")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = mixing.document_mix(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) and all(sum(s["words"] for s in r.shards) == r.taken for r in got)
    assert len({s["shard"] for r in got for s in r.shards}) > 1 and next(r.shards for r in got if r.doc_id == 8) == []
    targets = mixing.source_targets(spark.createDataFrame([("a", 1300), ("b", 9000), (None, 70)], "source string, size long"))
    drawn = mixing.mixed_blocks(targets, block_words=10).groupBy("shard").count().orderBy("shard").collect()
    assert [r.shard for r in drawn] == [*range(len(drawn))] and {r["count"] for r in drawn[:-1]} == {4} and len(drawn) > 200


def test_stop_words_are_judged_where_a_list_exists(spark):
    # Made up for the test.
    text = " ".join(f"слово{i} река{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text, "ru"), (2, text, "en"), (3, text, None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality.good_documents(docs).collect()} == {1, 3}


def test_permutation_hits_every_index_once(spark):
    for n in (1, 2, 7, 100):
        got = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n).cast("long"), F.lit("k"))).collect()
        assert sorted(r[0] for r in got) == list(range(n))


def test_quality_measures(docs, empty):
    got = {r.doc_id: r for r in quality.judged(docs).collect()}
    for i, text in enumerate(TEXTS):
        words, row = WORD.findall(text or ""), got[i * 3]
        runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, r in enumerate(runs) if runs.count(r) > 1 for j in range(3)} if len(runs) < 2000 else None
        full = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(words), sum(map(len, words)), len(full) - len(set(full)))
        assert repeated is None or row.n_repeat_words == len(repeated)
    good = quality.good_documents(docs)
    assert good.columns == docs.columns and {r.doc_id for r in good.collect()} == {d for d, r in got.items() if r.kept}
    assert quality.judged(empty).count() == 0


def test_benchmark_passages_with_and_without_edits(spark, empty):
    passage = "a quiet harbour keeps seven boats, and none of them has sailed since the long winter of grey ice"
    edited = passage.replace("seven", "sevn").replace("grey", "gray")
    rows = [(1, f"Before it. {passage.upper()}\n and after"), (2, f"x {edited} y"), (3, passage[:45]), (4, None), (5, ""),
            (6, "a quiet evening and seven other words about boats and ice that share a few letters with it")]
    items = spark.createDataFrame([(9, passage), (8, "short"), (7, None)], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(1, 9, 0), (2, 9, 2)]
    assert decontamination.without_leaks(empty, items).count() == 0


def test_short_benchmark_passages_match_whole_words():
    # Questions and texts made up for the test.
    items = [(1, "What is 2+2?"), (2, "Who sails the seven boats  at night"), (3, "ice"), (4, "北京在哪里"), (5, " "), (6, "ICE"),
             (7, "x" * 49), (8, "Name a red bird")]
    known = decontamination.Passages(items)
    texts = {"He asked: 'what is\n2+2?' Then": {(1, 11, 23)}, "A nice price, iced": set(), "On ice.": {(3, 3, 6), (6, 3, 6)},
             "who sails the seven boats at night": {(2, 0, 34)}, "who sails the seven boat at night": {(2, 0, 33)},
             "name a rod bird": {(8, 0, 15)}, "name a rod bard": set(),
             "请问北京在哪里呢": {(4, 2, 7)}, "": set(), "x" * 45: set(), "a " + "x" * 49: {(7, 2, 51)}, "ic": set()}
    for text, want in texts.items():
        found = list(known.within(text))
        assert {f[:3] for f in found} == want and len(found) == len(want), text


def test_common_words_in_the_benchmark_give_no_document_away(spark):
    # Made up for the test.
    texts = [f"The {w} of the north holds the {w}s, and the {k} ways to it." for k, w in enumerate(["boat", "oak", "elm"] * 30)]
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate([*texts, "Now: which heron eats copper wire at dawn?", None])],
                                 "doc_id long, text string, word string")
    items = spark.createDataFrame([(1, "The"), (2, "Which heron eats copper wire at dawn?"), (3, "of the"), (4, None), (5, "?!")],
                                  "item_id long, text string")
    assert {r.item_id for r in decontamination.contaminated(docs, items).collect()} == {1, 2, 3}
    assert {r.doc_id for r in decontamination.without_leaks(docs, items).collect()} == {*range(90), 91}


def test_places_of_edited_passages_are_told_once():
    """Passages with random edits are found within the budget, each place once; letters are made up for the test."""
    rnd = random.Random(11)
    letters = lambda n: "".join(rnd.choice("abcdefghij") for _ in range(n))
    for size in [*range(13, 60, 3), 90, 150]:
        passage, budget = letters(size), decontamination.edit_budget(size)
        text = list(passage)
        for at in rnd.sample(range(size), budget):
            text[at] = rnd.choice(["", "z", text[at] + "z"])
        found = list(decontamination.Passages([(1, passage)]).within(letters(40) + "".join(text) + letters(40)))
        assert len(found) == 1 and found[0][3] <= budget


def test_rows_with_null_or_equal_ids_are_told_apart(spark):
    stem = [" ".join(f"{w}{i}" for i in range(150)) for w in ("oak", "elm", "ash", "fir", "yew")]
    ids = [None, None, 1, 1, None, 2, 1]
    texts = [stem[0], stem[1], stem[2], stem[3], stem[2], stem[4], stem[3]]
    docs = spark.createDataFrame([(i, t, "a", len(t)) for i, t in zip(ids, texts, strict=True)],
                                 "doc_id long, text string, source string, n_chars long")
    rows = lambda df: sorted((r.doc_id or 0, r.text) for r in df.collect())
    kept = simhash.without_near_duplicates(docs)
    distinct = sorted([(0, stem[0]), (0, stem[1]), (1, stem[2]), (1, stem[3]), (2, stem[4])])
    assert rows(kept) == distinct
    items = spark.createDataFrame([(1, stem[0][:200]), (2, stem[3][:200])], "item_id long, text string")
    assert rows(decontamination.without_leaks(kept, items)) == sorted([(0, stem[1]), (1, stem[2]), (2, stem[4])])
    # A single source is taken once in full.
    assert rows(mixing.mixed_documents(kept)) == distinct


def test_lines_on_many_sites(spark, empty):
    rows = [(i, f"own {i}\n Share this page. \nend", f"s{i % 6}") for i in range(12)] + [(50, None, "s0"), (51, "", None)]
    got = {r.doc_id: r for r in lines.without_shared_lines(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=6).collect()}
    assert got[3].text == "own 3" and (got[3].n_lines, got[3].n_removed) == (3, 2)
    assert got[50].text is None and got[51].text == ""
    unnamed = spark.createDataFrame([(None, f"own {i}\nShare this page.", f"s{i}") for i in range(6)], "doc_id long, text string, source string")
    assert {r.text for r in lines.without_shared_lines(unnamed).collect()} == {f"own {i}" for i in range(6)}
    assert lines.without_shared_lines(empty).count() == 0


def test_archive_round_trip(spark, tmp_path):
    big = "".join(chr(33 + i % 90) for i in range(17_000_000))
    html = ["<p>é</p>", "<p>é</p>", None, "", "<b>", big]
    rows = [(i, f"http://x/{i} a" if i else None, h, b"extra") for i, h in enumerate(html)]
    path = f"file://{tmp_path}/warc"
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string, payload binary"), path)
    got = {r.page_id: r for r in warc.read_archive(spark, path).collect()}
    for i, h in enumerate(html):
        data = (h or "").encode()
        full = max(k for k, x in enumerate(html) if (x or "") == (h or ""))
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if full == i else ("revisit", full))
        assert full != i or bytes(got[i].payload) == data
    total = 0
    for name in os.listdir(tmp_path / "warc"):
        if name.startswith("part"):
            with open(tmp_path / "warc" / name, "rb") as file:
                end = file.seek(0, 2)
                total += sum(1 for a in range(0, end, 5000) for _ in warc.members(file, a, a + 5000))
    assert total == len(html)


def test_secrets(spark, empty):
    # Made-up credentials, none of them real.
    text = "é Token = 'abcdefgh12' x AKIAABCDEFGHIJKL1 api_key:short " + "0af3" * 9 + " secret=token=x"
    rows = [(1, text), (2, None), (3, ""), (4, "no such thing")]
    got = {r.doc_id: r.found for r in secrets.secret_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    spans = [(m.start(), k, m.end()) for k, p in enumerate(["Token = 'abcdefgh12", "AKIA[A-Z0-9]+", "(0af3)+"]) for m in re.finditer(p, text)]
    assert [tuple(x) for x in got[1]] == spans and got[2] == got[3] == got[4] == []
    assert secrets.secret_spans(empty).count() == 0


def test_texts_with_very_many_secrets(spark):
    # Made-up keys, none of them real.
    text = " ".join(f"AKIA{k:012d} é" for k in range(30_000))
    found = secrets.secret_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().found
    assert [(x.start, x.kind, x.end) for x in found] == [(m.start(), 1, m.end()) for m in re.finditer("AKIA[0-9]+", text)]


def test_trigrams_are_necessary():
    assert secrets.trigram_query("[0-9a-f]{32,}") == []
    assert secrets.trigram_query("(?:abcd|xyz)[0-9]") == [[frozenset({"abc", "bcd"}), frozenset({"xyz"})]]


def test_shards_are_even(docs):
    got = sharding.resharded(docs, F.col("source"), 4).select("doc.doc_id", "size", "shard").collect()
    sizes = [sum(r["size"] for r in got if r.shard == s) for s in range(4)]
    assert {r.doc_id: r["size"] for r in got} == {i * 3: len((t or "").encode()) + 8 for i, t in enumerate(TEXTS)}
    longest = max(r["size"] for r in got)
    assert max(sizes) <= max(longest, sum(sizes) / 4 * 1.2)


def test_flow_moves_the_fewest_bytes():
    flow = sharding.least_cost_flow([10, 2, 3], [5, 5, 5], [[int(i != j) for j in range(3)] for i in range(3)])
    assert [sum(f) for f in flow] == [10, 2, 3] and [flow[i][i] for i in range(3)] == [5, 2, 3]


def test_words_whose_case_matters_keep_the_ids_of_the_tokenizer():
    from tokenizers import Tokenizer

    path = tokens.default_tokenizer()
    whole, encode = Tokenizer.from_file(path), tokens.WordEncoder(path)
    # Made up for the test; the letters with combining marks exist as one code point in lower case only.
    texts = ["İstanbul and DİYARBAKIR", "a <|ENDOFTEXT|> b <|endoftext|> c", "END<|endoftext|>Of <|EndOfText|>", "ABC<| Abc",
             "J\u030cA T\u0308O W\u030aE H\u0331I", "Plain Words, ÉCOLE"]
    ids, size = encode([t.encode() for t in texts])
    want = [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(size)[:-1])] == want


def test_tokens_round_trip(docs, spark, tmp_path):
    from tokenizers import Tokenizer

    path = tokens.default_tokenizer()
    tokens.write_tokens(docs, f"file://{tmp_path}/ids", path)
    rows = {r.doc_id: r.tokens for r in tokens.read_tokens(spark, f"file://{tmp_path}/ids").collect()}
    whole, start = Tokenizer.from_file(path), 0
    index = {r.doc_id: r for r in tokens.token_index(spark, f"file://{tmp_path}/ids").collect()}
    for i, text in enumerate(TEXTS):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [tokens.END_ID]
        assert rows[i * 3] == ids
        row = index[i * 3]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_repeats_in_rows_without_an_id_of_their_own(spark):
    """Two texts with one id lose only their own repeats, and a null id comes last; texts are made up for the test."""
    rnd = random.Random(5)
    a, b, c = ("".join(rnd.choice("abcdefghij ") for _ in range(70)) for _ in range(3))
    rows = [(1, a), (2, "x" + a), (2, b + "yy"), (2, b + "yy"), (None, b + c), (3, c), (None, None)]
    got = [(r.doc_id, bytes(r.kept).decode()) for r in substrings.without_repeats(spark.createDataFrame(rows, "doc_id int, text string")).collect()]
    want = [(1, a), (2, "x"), (2, b + "yy"), (2, b + "yy"), (None, ""), (3, c), (None, "")]
    assert sorted(got, key=repr) == sorted(want, key=repr)
