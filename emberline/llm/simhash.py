"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints within ``radius`` bits of each other have a value between them
that lies within half the radius of both.  So every distinct fingerprint emits
all variants within half the radius, and fingerprints that meet in a variant are
linked.  A variant is not shipped on its own: the fingerprint travels once to
each cell (a value of its leading bits) that holds some of its variants, and the
variants are formed and compared inside the cell.  A cell returns a spanning
forest of its links, never all pairs of a group.

Defined results: a null or empty text has fingerprint zero and is linked like
any other; equal texts share a fingerprint and a component; columns other than
the key and the text are neither read nor returned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.graph import link_components
from emberline.sources.tables import Scratch, input_table, numbered

BITS = 64
HASH_SEED = 42
#: Variants that one step of a task holds at most, and those a cell is meant to hold.
STEP_VARIANTS, CELL_VARIANTS = 4_000_000, 1_000_000


def shingle_hashes(text: bytes, words_per_shingle: int) -> np.ndarray:
    """XXH64 of every run of ``words_per_shingle`` words, lower-cased and space-joined."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    if len(words) <= words_per_shingle:
        return np.array([xxhash.xxh64_intdigest(joined, HASH_SEED)], np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-words_per_shingle] + 1])
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], HASH_SEED)
              for a, b in zip(starts.tolist(), ends[words_per_shingle - 1:].tolist(), strict=True)]
    return np.array(hashes, np.uint64)


def fingerprint(text: bytes, words_per_shingle: int) -> int:
    """64 bits, each set if it is set in over half the shingle hashes (as a signed integer)."""
    hashes = shingle_hashes(text, words_per_shingle)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, words_per_shingle: int) -> Column:
    """Fingerprint of a text column; words are separated by ASCII white space."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or b"", words_per_shingle) for t in texts], pa.int64())

    return of(text.cast("binary"))


def _masks(bits: int, flips: int) -> np.ndarray:
    """All values with exactly ``flips`` of the lowest ``bits`` bits set."""
    return np.array([sum(1 << b for b in c) for c in combinations(range(bits), flips)], np.uint64)


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``n`` nodes along the links a - b."""
    label = np.arange(n)
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        open_ = low != high
        if not open_.any():
            break
        a, b = a[open_], b[open_]
        np.minimum.at(label, high[open_], low[open_])
        while (label != label[label]).any():
            label = label[label]
    return label


def _meetings(prints: np.ndarray, flipped: np.ndarray, free: int, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (index, index) between fingerprints that share a variant over the lowest ``free`` bits.

    ``flipped`` counts the leading bits in which a fingerprint differs from the
    cell.  Too many variants for one step are halved by the next leading bit.
    """
    reach = (radius + 1) // 2

    def step(rows: np.ndarray, spent: np.ndarray, free: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sizes = [sum(math.comb(free, f) for f in range(left + 1)) for left in range(reach, -1, -1)]
        if len(rows) < 2:
            return
        if free and sum(int((spent == s).sum()) * size for s, size in enumerate(sizes)) > STEP_VARIANTS:
            bit = (prints[rows] >> np.uint64(free - 1)) & np.uint64(1)
            for side in (0, 1):
                cost = spent + (bit != side)
                yield from step(rows[cost <= reach], cost[cost <= reach], free - 1)
            return
        low = prints[rows] & np.uint64((1 << free) - 1)
        values, owners, flips = [], [], []
        for f in range(reach + 1):
            masks = _masks(free, f)
            able = np.flatnonzero(spent + f <= reach)
            values.append((low[able, None] ^ masks).ravel())
            owners.append(np.repeat(able, len(masks)))
            flips.append(np.repeat(spent[able] + f, len(masks)))
        value, owner, flip = map(np.concatenate, (values, owners, flips))
        ordered = np.sort(value)
        shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if not len(shared):
            return
        slot = (value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)
        seen = np.zeros(1 << 22, bool)
        seen[(shared * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)] = True
        some = np.flatnonzero(seen[slot])
        at = np.minimum(np.searchsorted(shared, value[some]), len(shared) - 1)
        some, at = some[shared[at] == value[some]], at[shared[at] == value[some]]
        order = np.lexsort((flip[some], at))
        some, at = some[order], at[order]
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        centre = some[np.repeat(first, np.diff(np.r_[first, len(at)]))]
        a, b = rows[owner[centre]], rows[owner[some]]
        near = (a != b) & (np.bitwise_count(prints[a] ^ prints[b]) <= radius)
        yield a[near], b[near]

    yield from step(np.arange(len(prints)), flipped.astype(np.int64), free)


def near_links(prints: DataFrame, radius: int, count: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits.

    ``prints`` has one row per distinct ``fingerprint`` (bigint), about
    ``count`` in all.  Any two fingerprints within the radius are connected by
    the links returned, each of which joins two such fingerprints.
    """
    reach = (radius + 1) // 2
    variants = count * sum(math.comb(BITS, f) for f in range(reach + 1))
    lead = min(40, max(4, math.ceil(math.log2(max(1, variants / CELL_VARIANTS)))))
    free = BITS - lead
    masks = np.concatenate([_masks(lead, f) for f in range(reach + 1)]).tolist()
    cells = prints.withColumn("flip", F.explode(F.lit([int(m) for m in masks]).cast("array<bigint>"))).select(
        F.shiftrightunsigned("fingerprint", free).bitwiseXOR(F.col("flip")).alias("cell"),
        "fingerprint", F.bit_count("flip").alias("flipped"))

    def inside(table: pa.Table) -> pa.Table:
        values = table["fingerprint"].to_numpy().view(np.uint64)
        links = list(_meetings(values, table["flipped"].to_numpy(), free, radius))
        a, b = (np.concatenate([x[i] for x in links] or [np.empty(0, np.int64)]) for i in (0, 1))
        label = _forest(len(values), a, b)
        linked = np.flatnonzero(label != np.arange(len(values)))
        signed = values.view(np.int64)
        return pa.table({"a": signed[label[linked]], "b": signed[linked]})

    return cells.groupBy("cell").applyInArrow(inside, "a long, b long")


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   words_per_shingle: int = 4, radius: int = 4) -> DataFrame:
    """``key``, ``fingerprint`` (bigint) and ``component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits belong
    together, and so do chains of them; ``component_id`` is the smallest key
    reachable.  Links within a radius are exact: the result is the same as from
    comparing all pairs, save that a forest may join two fingerprints of one
    component through others.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    printed = scratch.store(docs.select(
        F.col(key), fingerprint_column(F.col(text), words_per_shingle).alias("fingerprint")))
    firsts = scratch.store(printed.groupBy("fingerprint").agg(F.min(key).alias("first")))
    links = scratch.store(near_links(firsts.select("fingerprint"), radius, firsts.count()))
    found = link_components(links).withColumnRenamed("node", "fingerprint")
    grouped = firsts.join(found, "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return printed.join(classes, "fingerprint").select(key, "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint as 16 hexadecimal digits."""
    return simhash_groups(input_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, words_per_shingle: int = 4, radius: int = 4) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, all columns kept.

    Rows are told apart by a key of their own, so rows with equal or null ids
    go only where their texts are near duplicates; null ids count as largest.
    """
    rows = Scratch(docs.sparkSession, "documents").store(numbered(docs))
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "row")
    groups = simhash_groups(rows.select(key.alias("key"), F.col("doc.text").alias("text")), "key", "text",
                            words_per_shingle, radius)
    kept = groups.where(F.col("key") == F.col("component_id")).select("key.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")
