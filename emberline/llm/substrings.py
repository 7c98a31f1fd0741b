"""Repeated passages across documents, removed by sorting suffixes.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts in a
document with a smaller id.  Only suffixes that can matter are sorted:

1. The ``GRAM`` bytes with the least hash within a string of ``LENGTH`` bytes are
   its anchor.  Equal strings have equal anchors, and neighbouring strings mostly
   share one, so a few anchors stand for all places of a text.
2. Anchors found in a single document are dropped.
3. The text around each remaining anchor is sent to the bucket of the anchor's
   hash, where all suffixes at one distance from their anchors are sorted: a
   multikey quicksort to a shallow depth, then blind tries for groups with a
   longer common prefix.  Suffixes that agree in ``LENGTH`` bytes end up side by
   side, and all but those of the smallest document mark their bytes.

What several documents of a batch share is settled there and travels once, so a
passage that a third of all documents hold makes one row per batch.

Defined results: a null text is empty; rows repeated with one id never count
against each other, and each loses its own repeats; a null id comes after all
others; shorter texts lose nothing; columns beside id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.sources.tables import Scratch, input_table

LENGTH, GRAM = 50, 20
#: Bytes of text handled in one step; a longer text is cut into overlapping pieces.
STEP_BYTES = 1 << 19
PLACE = np.uint64((1 << 20) - 1)
#: Bytes of text for each bucket, and the number of buckets that even a small corpus gets.
BUCKET_BYTES, LEAST_BUCKETS = 24 << 20, 64
SHALLOW_WORDS = 2
#: Stands for a null id.
LAST_ID = (1 << 63) - 1
MULTIPLIER = 0x9E3779B97F4A7C15
ROWS = "bucket long, settled boolean, docs binary, grams binary, firsts binary, sizes binary, texts binary"
NAMES = [part.split()[0] for part in ROWS.split(", ")]


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, int, bytes, object]]]:
    """Steps of (doc_id, offset, text, extra) that hold about ``STEP_BYTES`` bytes each."""
    held, size = [], 0
    for batch in batches:
        extras = batch["extra"] if "extra" in batch.schema.names else [None] * len(batch)
        for doc, base, text, extra in zip(batch["doc_id"], batch["base"], batch["text"], extras, strict=True):
            data, base = text.as_py() or b"", base.as_py()
            for at in range(0, max(1, len(data) - LENGTH + 1), STEP_BYTES):
                part = data[at:at + STEP_BYTES + LENGTH - 1]
                if size + len(part) > 2 * STEP_BYTES - LENGTH:
                    yield held
                    held, size = [], 0
                held.append((doc.as_py(), base + at, part, extra))
                size += len(part)
    if held:
        yield held


def anchors(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Place and hash of each anchor, and the first and last string that it stands for.

    ``data`` holds texts of the given sizes end to end; no string crosses a text.
    """
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    with np.errstate(over="ignore"):
        base, power = np.uint64(MULTIPLIER), {}
        h, width = data.astype(np.uint64) + np.uint64(1), 1
        while width < 16:
            h = h[:-width] * base + h[width:]
            base, width = base * base, width * 2
            power[width] = h, base
        four, by_four = power[4]
        h = power[16][0][:len(data) - GRAM + 1] * by_four + four[16:]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(MULTIPLIER)
    least, width, span = (h & ~PLACE) | np.arange(len(h), dtype=np.uint64), 1, LENGTH - GRAM + 1
    while width * 2 <= span:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    starts = np.cumsum(sizes) - sizes
    edge = np.zeros(len(data) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + np.maximum(0, sizes - LENGTH + 1), -1)
    string = np.flatnonzero(np.cumsum(edge)[:len(least)])
    place = (least[string] & PLACE).astype(np.int64)
    new = np.flatnonzero(np.r_[True, place[1:] != place[:-1]]) if len(place) else np.empty(0, np.int64)
    last = np.r_[new[1:], len(place)][:len(new)] - 1
    return place[new], string[new], string[last], h[place[new]]


def laid_out(step: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, sizes, ids and offsets of the texts of a step."""
    sizes = np.array([len(x[2]) for x in step], np.int64)
    return (np.frombuffer(b"".join(x[2] for x in step), np.uint8), sizes,
            np.array([x[0] for x in step], np.int64), np.array([x[1] for x in step], np.int64))


def packed(rows: list[dict]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.bool_(), *[pa.binary()] * 5]
    return pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(NAMES, kinds, strict=True))))


def by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for rows in np.split(order, cuts) if len(order) else []:
        yield int(bucket[rows[0]]), rows


def anchor_rows(buckets: int):
    """Anchors of each step: those of a single document to their bucket, the others as settled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in pieces(batches):
            data, sizes, docs, _ = laid_out(step)
            place, _, _, gram = anchors(data, sizes)
            owner = docs[np.searchsorted(np.cumsum(sizes), place, "right")]
            pair = np.unique(np.rec.fromarrays([gram, owner], names="gram,doc")) if len(gram) else None
            if pair is None:
                continue
            first = np.r_[True, pair.gram[1:] != pair.gram[:-1]]
            single = first & np.r_[first[1:], True]
            rows = [dict(zip(NAMES, (b, False, np.where(single[i], pair.doc[i], 0).tobytes(), pair.gram[i].tobytes(),
                                     single[i].tobytes(), None, None), strict=True))
                    for b, i in ((b, np.flatnonzero(first)[k]) for b, k in
                                 by_bucket((pair.gram[first] % np.uint64(buckets)).astype(np.int64)))]
            if not single.all():
                rows.append(dict(zip(NAMES, (int(docs[0]) % buckets, True, pair.doc[~single].tobytes(),
                                             pair.gram[~single].tobytes(), None, None, None), strict=True)))
            yield packed(rows)
    return run


def joined(table: pa.Table, name: str, kind: type, settled: bool) -> np.ndarray:
    """One column of the rows of a kind, end to end."""
    parts = [x for x, s in zip(table[name].to_pylist(), table["settled"].to_pylist(), strict=True) if s == settled and x]
    return np.frombuffer(b"".join(parts), kind)


def shared_anchors(table: pa.Table) -> pa.Table:
    """Per document, the anchors of a bucket that another document has too."""
    gram, doc, single = (joined(table, n, k, False) for n, k in (("grams", np.uint64), ("docs", np.int64), ("firsts", bool)))
    order = np.argsort(gram, kind="stable")
    gram, doc, single = gram[order], doc[order], single[order]
    same = np.r_[False, gram[1:] == gram[:-1]] if len(gram) else np.zeros(0, bool)
    told = (same | np.r_[same[1:], False][:len(same)]) & single
    docs = np.concatenate([doc[told], joined(table, "docs", np.int64, True)])
    grams = np.concatenate([gram[told], joined(table, "grams", np.uint64, True)])
    found = [(int(docs[i[0]]), grams[i].tobytes()) for _, i in by_bucket(docs)]
    return pa.table({"doc_id": pa.array([x[0] for x in found], pa.int64()),
                     "found": pa.array([x[1] for x in found], pa.binary())})


def heads(values: np.ndarray) -> np.ndarray:
    """Which of the sorted values begin a run of equal ones."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return new


def merged(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The union of intervals as rows of (start, end), in order."""
    out = np.empty((len(start), 2), np.int64)
    if not len(start):
        return out
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(start[1:] > reach[:-1]) + 1
    out[0, 0], out[1:len(new) + 1, 0] = start[0], start[new]
    out[:len(new), 1], out[len(new), 1] = reach[new - 1], reach[-1]
    return out[:len(new) + 1]


def context_rows(buckets: int):
    """The text around each shared anchor; of equal ones in a step only that of the smallest document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in pieces(batches):
            data, sizes, docs, offsets = laid_out(step)
            place, low, high, gram = anchors(data, sizes)
            text = np.searchsorted(np.cumsum(sizes), place, "right")
            keep, ends = np.zeros(len(place), bool), np.searchsorted(text, np.arange(len(step) + 1))
            for i, (_, _, _, extra) in enumerate(step):
                known = np.frombuffer(b"".join(extra.as_py()), np.uint64)
                keep[ends[i]:ends[i + 1]] = np.isin(gram[ends[i]:ends[i + 1]], known)
            place, low, high, gram, text = (x[keep] for x in (place, low, high, gram, text))
            whole, doc = data.tobytes(), docs[text]
            first = low - (np.cumsum(sizes) - sizes)[text] + offsets[text]
            around = [whole[a:b] for a, b in zip(low.tolist(), (high + LENGTH).tolist(), strict=True)]
            least: dict[tuple[bytes, int], int] = {}
            keys = list(zip(around, (place - low).tolist(), strict=True))
            for k, d in zip(keys, doc.tolist(), strict=True):
                if d < least.get(k, d + 1):
                    least[k] = d
            repeated = np.array([least[k] < d for k, d in zip(keys, doc.tolist(), strict=True)], bool)
            rows = []
            sent = np.flatnonzero(~repeated)
            for b, k in by_bucket((gram[sent] % np.uint64(buckets)).astype(np.int64)):
                i = sent[k]
                rows.append(dict(zip(NAMES, (
                    b, False, doc[i].tobytes(), gram[i].tobytes(), first[i].tobytes(),
                    np.stack([high[i] - low[i] + LENGTH, place[i] - low[i]], axis=1).astype(np.int32).tobytes(),
                    b"".join(around[j] for j in i)), strict=True)))
            if repeated.any():
                ends_ = (first + high - low + LENGTH)[repeated]
                rows.append(dict(zip(NAMES, (int(docs[0]) % buckets, True, doc[repeated].tobytes(), None,
                                             first[repeated].tobytes(), ends_.tobytes(), None), strict=True)))
            if rows:
                yield packed(rows)
    return run


def multikey_sorted(strings: np.ndarray, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings by their first words, and the group of equal ones that each belongs to.

    The strings come in the order of their anchors.  Each word of eight bytes
    is one key of the quicksort; strings alone in their group take no part in
    the next round.
    """
    order, group = np.arange(len(strings)), np.cumsum(heads(gram)) - 1
    for i in range(SHALLOW_WORDS):
        key = np.ascontiguousarray(strings[:, 8 * i:8 * i + 8]).view(">u8").ravel().astype(np.uint64)
        tied = np.flatnonzero(np.bincount(group)[group] > 1)
        inner = np.lexsort((key[order[tied]], group[tied]))
        order[tied] = order[tied[inner]]
        value = key[order]
        group = np.cumsum(np.r_[False, (group[1:] != group[:-1]) | (value[1:] != value[:-1])])
    return order, group


def trie_sorted(strings: np.ndarray, order: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Finish the order within groups by blind tries, one level of all tries at a time.

    A node skips to the first byte in which its strings differ and branches
    there; a group without such a byte is a leaf of equal strings.
    """
    open_ = np.flatnonzero(np.bincount(group)[group] > 1)
    group = group * 1
    while len(open_):
        rows, own = order[open_], group[open_]
        head = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        count = np.diff(np.r_[head, len(own)])
        differs = strings[rows] != strings[np.repeat(rows[head], count)]
        where = np.where(differs.any(axis=1), differs.argmax(axis=1), LENGTH)
        branch = np.repeat(np.minimum.reduceat(where, head), count)
        live = branch < LENGTH
        open_, rows, own, branch = open_[live], rows[live], own[live], branch[live]
        if not len(open_):
            break
        byte = strings[rows, branch]
        inner = np.lexsort((byte, own))
        order[open_] = rows[inner]
        byte, own = byte[inner], own[inner]
        # New groups take the place of their first member, which keeps them apart and in order.
        new = np.r_[True, (own[1:] != own[:-1]) | (byte[1:] != byte[:-1])]
        starts = np.flatnonzero(new)
        size = np.diff(np.r_[starts, len(own)])
        group[open_] = len(strings) + np.repeat(open_[starts], size)
        open_ = open_[np.repeat(size, size) > 1]
    return order, group


def repeated_strings(table: pa.Table) -> pa.Table:
    """Per document, the parts around a bucket's anchors that a smaller document holds too."""
    doc, gram, first, size = (joined(table, n, k, False) for n, k in (
        ("docs", np.int64), ("grams", np.uint64), ("firsts", np.int64), ("sizes", np.int32)))
    size, before = size.reshape(-1, 2).astype(np.int64).T if len(size) else np.empty((2, 0), np.int64)
    text, at = joined(table, "texts", np.uint8, False), np.cumsum(size) - size
    docs, starts = [joined(table, "docs", np.int64, True)], [joined(table, "firsts", np.int64, True)]
    ends = [joined(table, "sizes", np.int64, True)]
    by_anchor = np.argsort(gram, kind="stable")
    doc, gram, first, size, before, at = (x[by_anchor] for x in (doc, gram, first, size, before, at))
    anchor = np.cumsum(heads(gram))
    windows = np.lib.stride_tricks.sliding_window_view(text, LENGTH) if len(text) >= LENGTH else None
    for distance in range(LENGTH - GRAM + 1):
        # Equal strings have their anchors at equal distances.
        skip = before - distance
        rows = np.flatnonzero((skip >= 0) & (skip <= size - LENGTH))
        # A string whose anchor no other one has at this distance has no equal.
        rows = rows[np.bincount(anchor[rows])[anchor[rows]] > 1] if len(rows) else rows
        if not len(rows):
            continue
        strings = windows[(at + skip)[rows]]
        order, group = trie_sorted(strings, *multikey_sorted(strings, gram[rows]))
        own = doc[rows[order]]
        head = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        least = np.repeat(np.minimum.reduceat(own, head), np.diff(np.r_[head, len(own)]))
        hit = rows[order[own > least]]
        docs.append(doc[hit])
        starts.append((first + skip)[hit])
        ends.append((first + skip)[hit] + LENGTH)
    docs, starts, ends = map(np.concatenate, (docs, starts, ends))
    found = [(int(docs[i[0]]), merged(starts[i], ends[i]).tobytes()) for _, i in by_bucket(docs)]
    return pa.table({"doc_id": pa.array([x[0] for x in found], pa.int64()),
                     "found": pa.array([x[1] for x in found], pa.binary())})


def placed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` without nulls, ``text`` in bytes, and ``base``: where the text begins among all texts of this id.

    The base comes from the text's hash, as no text is longer than 32 bits can count.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"), text.alias("text"),
                       F.shiftleft(F.xxhash64(text).bitwiseAND(F.lit((1 << 31) - 1)), 32).alias("base"))


def removed_spans(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """``doc_id`` and ``found``: lists of (start, end) pairs of bytes to remove, counted from the texts' bases."""
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = max(LEAST_BUCKETS, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), total // BUCKET_BYTES + 1)
    shared = scratch.store(texts.mapInArrow(anchor_rows(buckets), ROWS).groupBy("bucket")
                           .applyInArrow(shared_anchors, "doc_id long, found binary"))
    known = shared.groupBy("doc_id").agg(F.collect_list("found").alias("extra"))
    return scratch.store(texts.join(known, "doc_id").select("doc_id", "base", "text", "extra")
                         .mapInArrow(context_rows(buckets), ROWS).groupBy("bucket")
                         .applyInArrow(repeated_strings, "doc_id long, found binary"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay, of every document."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, base, text, found in zip(*(batch[c] for c in ("doc_id", "base", "text", "found")), strict=True):
                data, base = text.as_py(), base.as_py()
                spans = np.frombuffer(b"".join(found.as_py() or []), np.int64).reshape(-1, 2) - base
                spans = spans[(spans[:, 0] >= 0) & (spans[:, 0] < len(data))]
                spans = merged(spans[:, 0], spans[:, 1]).tolist()
                edges = [0, *(x for s in spans for x in s), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append({"doc_id": None if doc.as_py() == LAST_ID else doc.as_py(), "n_bytes": len(data), "n_removed": len(data) - len(kept),
                             "n_spans": len(spans), "kept": kept})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                ("n_spans", pa.int64()), ("kept", pa.binary())]))

    texts = placed_texts(docs)
    spans = removed_spans(texts, Scratch(docs.sparkSession, "substrings")).groupBy("doc_id") \
        .agg(F.collect_list("found").alias("found"))
    return texts.join(spans, "doc_id", "left").select("doc_id", "base", "text", "found") \
        .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document, as a SHA-256 digest."""
    return without_repeats(input_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
