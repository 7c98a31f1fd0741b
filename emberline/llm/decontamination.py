"""Benchmark passages in documents, found by the q-gram lemma.

A passage that stands in a text with at most ``k`` edits shares all but ``k * q``
of its q-grams with it, and all of these lie on neighbouring diagonals (place in
the text minus place in the passage).  So shared q-grams are counted in bands of
diagonals that overlap by the edit budget; a band with enough of them marks a
region, and an alignment within the band decides.  Letters are compared in lower
case and runs of white space as one space.

The passages go to the tasks in slices of bounded size, so a large benchmark
costs more passes over the documents and no more memory.

The edit budget is the same share of every passage's length, and short passages
have shorter q-grams.  A passage too short for a single edit counts only where it
begins and ends at a word boundary, as its letters also occur inside other words.

Defined results: a null or blank text or passage holds nothing; rows repeated
with one id are each searched; columns beside id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.sources.tables import Scratch, input_table

#: Letters of a q-gram, powers of two; a passage has the longest that leave it a q-gram beside all edits.
GRAMS = (8, 4)
EDIT_SHARE = 0.08
#: A passage that an average document holds more often than this by chance is no sign of a leak.
CHANCE = 1e-6
SLICE_CHARS = 4_000_000
#: Places whose runs of words are compared with short passages at once.
STEP_STARTS = 50_000
FOUND = "doc_id long, item_id long, start int, end int, edits int"
#: Multiplier of the rolling hash, modulo 2^64.
BASE = 0x9E3779B97F4A7C15
#: Scripts written without spaces, where a word may begin at any letter: Thai and Lao, Burmese, Khmer, kana, ideographs.
UNSPACED = ((0x0E00, 0x0F00), (0x1000, 0x10A0), (0x1780, 0x1800), (0x3040, 0x3100), (0x3400, 0xA000),
            (0xF900, 0xFB00), (0x20000, 0x40000))


def plain(text: str) -> str:
    return " ".join(text.lower().split())


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def edit_budget(length: int) -> int:
    return int(length * EDIT_SHARE)


def gram_hashes(letters: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit hash of every run of ``q`` letters, from those of its halves."""
    if len(letters) < q:
        return np.empty(0, np.uint64)
    out, width, base = letters.astype(np.uint64), 1, BASE
    while width < q:
        out = out[:-width] * np.uint64(base) + out[width:]
        width, base = width * 2, base * base % (1 << 64)
    return out


def aligned(passage: np.ndarray, text: np.ndarray, shift: int, width: int, budget: int) -> tuple[int, int, int] | None:
    """Start, end and edits of the best place of ``passage`` in ``text``, or None beyond ``budget`` edits.

    Only diagonals from ``shift`` to ``shift + width`` are filled in.
    """
    for begin in range(max(0, shift), min(shift + width, len(text) - len(passage)) + 1):
        if np.array_equal(text[begin:begin + len(passage)], passage):
            return begin, begin + len(passage), 0  # a verbatim copy; no alignment is better
    far = len(passage) + 1
    at = shift + np.arange(width + 1)
    cost, begin = np.where((at >= 0) & (at <= len(text)), 0, far), at.copy()
    steps = np.arange(width + 1)
    for i, letter in enumerate(passage):
        here = at + i  # the letter of the text that a step along the diagonal reads
        valid = (here >= 0) & (here < len(text))
        same = text[np.clip(here, 0, max(0, len(text) - 1))] == letter if len(text) else np.zeros(width + 1, bool)
        new = np.where(valid, cost + ~same, far)
        start = begin.copy()
        skip = np.append(cost[1:] + 1, far)  # the passage's letter has no partner
        better = skip < new
        new[better], start[better] = skip[better], np.append(begin[1:], 0)[better]
        # Letters of the text without a partner: the cheapest of the diagonals before, plus the distance.
        low = np.minimum.accumulate(new - steps)
        from_ = np.maximum.accumulate(np.where(new - steps == low, steps, 0))
        cost, begin = low + steps, start[from_]
    end = at + len(passage)
    cost = np.where((end >= 0) & (end <= len(text)), cost, far)
    best = int(cost.argmin())
    return (int(begin[best]), int(end[best]), int(cost[best])) if cost[best] <= budget else None


@lru_cache(maxsize=1)
def joining() -> np.ndarray:
    """For every code point, whether it forms one word with a neighbour of its kind."""
    out = np.array([category(chr(c))[0] in "LMN" for c in range(0x110000)])
    for first, end in UNSPACED:
        out[first:end] = False
    return out


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power of 0 .. ``n`` - 1, modulo 2^64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class WholePassages:
    """Benchmark items too short for an edit, searched by the hash of the whole item."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        hashes = np.array([(c * powers(BASE, len(c))).sum(dtype=np.uint64) for _, c in items], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.items = hashes[order], [items[k] for k in order]
        self.longest = max((len(c) for _, c in items), default=0)
        self.filled = np.zeros(1 << 20, bool)
        self.filled[hashes >> np.uint64(44)] = True

    def within(self, letters: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item, start, end, 0) of each item between word boundaries of a text."""
        if not self.items or not len(letters):
            return
        n, joins, seen = len(letters), joining()[letters], letters != ord(" ")
        edge = np.ones(n + 1, bool)
        edge[1:-1] = ~(joins[1:] & joins[:-1])
        starts, ends = np.flatnonzero(edge[:-1] & seen), np.flatnonzero(edge[1:] & seen) + 1
        # The hash of a run is the difference of two sums, shifted back to the power of zero.
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * powers(BASE, n), dtype=np.uint64)])
        back = powers(pow(BASE, -1, 1 << 64), n)
        for i in range(0, len(starts), STEP_STARTS):
            begin = starts[i:i + STEP_STARTS]
            first = np.searchsorted(ends, begin, "right")
            size = np.searchsorted(ends, begin + self.longest, "right") - first
            end = ends[np.repeat(first - np.cumsum(size) + size, size) + np.arange(int(size.sum()))]
            begin = np.repeat(begin, size)
            run = (sums[end] - sums[begin]) * back[begin]
            able = np.flatnonzero(self.filled[run >> np.uint64(44)])
            low, high = (np.searchsorted(self.hashes, run[able], side) for side in ("left", "right"))
            for k in np.flatnonzero(high > low).tolist():
                at, to = int(begin[able[k]]), int(end[able[k]])
                for item, own in self.items[low[k]:high[k]]:
                    if np.array_equal(letters[at:to], own):
                        yield item, at, to, 0


class EditedPassages:
    """Benchmark items with their q-grams sorted for lookup."""

    def __init__(self, items: list[tuple[int, np.ndarray]], q: int):
        self.items, self.q = items, q
        hashes = [gram_hashes(c, q) for _, c in items]
        self.gram = np.concatenate([*hashes, np.empty(0, np.uint64)])
        self.item = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        self.at = np.concatenate([*(np.arange(len(h)) for h in hashes), np.empty(0, np.int64)])
        order = np.argsort(self.gram, kind="stable")
        self.gram, self.item, self.at = self.gram[order], self.item[order], self.at[order]
        # Where the sorted q-grams with the same leading bits begin; there are some eight slots to a q-gram.
        bits = min(24, max(12, len(self.gram).bit_length() + 3))
        self.rest = np.uint64(64 - bits)
        self.slot = np.searchsorted(self.gram >> self.rest, np.arange((1 << bits) + 1, dtype=np.uint64)).astype(np.int32)
        self.filled = self.slot[1:] > self.slot[:-1]
        self.budget = np.array([edit_budget(len(c)) for _, c in items], np.int64)
        self.need = np.array([len(c) - q + 1 for _, c in items], np.int64) - self.budget * q

    def within(self, letters: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item, start, end, edits) of each item that a text holds."""
        if not self.items:
            return
        grams = gram_hashes(letters, self.q)
        slots = (grams >> self.rest).view(np.int64)
        place = np.flatnonzero(self.filled[slots])
        low = self.slot[slots[place]]
        size = self.slot[slots[place] + 1] - low
        hit = np.repeat(low - np.cumsum(size) + size, size) + np.arange(int(size.sum()))
        place = np.repeat(place, size)
        item = self.item[hit]
        # A passage with too few q-grams in the whole text has too few in every band.
        able = self.gram[hit] == grams[place]
        able &= (np.bincount(item[able], minlength=len(self.items)) >= self.need)[item]
        if not able.any():
            return
        item, diagonal = item[able], place[able] - self.at[hit[able]]
        # A region's diagonals span the budget, so it lies in some two neighbouring bands.
        step = self.budget[item] + 1
        band = np.floor_divide(diagonal, step) + (1 << 31)
        keys, count = np.unique(np.concatenate([item << 33 | band, item << 33 | band - 1]), return_counts=True)
        last = None
        for key in keys[count >= self.need[keys >> 33]].tolist():
            k, first = key >> 33, (key & (1 << 33) - 1) - (1 << 31)
            width = int(self.budget[k]) + 1
            found = aligned(self.items[k][1], letters, first * width, 2 * width - 1, width - 1)
            if not found:
                continue
            # Neighbouring bands may find one place, with more edits in one of them; the diagonals ascend.
            if last and (last[0] != k or last[2] <= found[0]):
                yield self.items[last[0]][0], *last[1:]
            elif last and last[3] <= found[2]:
                continue
            last = (k, *found)
        if last:
            yield self.items[last[0]][0], *last[1:]


class Passages:
    """All benchmark items, by the way in which their length lets them be searched."""

    def __init__(self, items: list[tuple[int, str]]):
        groups = {q: [] for q in (*GRAMS, None)}
        for item, text in items:
            if n := len(letters := codes(plain(text))):
                edits = edit_budget(n)
                groups[next((q for q in GRAMS if edits and n - q + 1 > edits * q), None)].append((item, letters))
        self.searches = [WholePassages(groups[None]), *(EditedPassages(groups[q], q) for q in GRAMS)]

    def within(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item, start, end, edits) of each passage that ``text`` holds; places count in plain letters."""
        letters = codes(plain(text))
        return chain.from_iterable(search.within(letters) for search in self.searches)


def slices(items: DataFrame) -> Iterator[Broadcast]:
    """The (item_id, text) pairs of all items in broadcasts of bounded size."""
    sized = items.where("text IS NOT NULL").select("item_id", "text", F.length("text").alias("_n"))
    number = int(sized.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]) // SLICE_CHARS + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(number))
    for k in range(number):
        yield items.sparkSession.sparkContext.broadcast(
            [(r["item_id"], r["text"]) for r in sized.where(part == k).toLocalIterator()])


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``start``, ``end`` and ``edits`` of each benchmark passage in a document."""

    def pass_over(passages: Broadcast) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Passages(passages.value)
            for batch in batches:
                rows = [(i.as_py(), *found) for i, t in zip(batch["doc_id"], batch["text"], strict=True)
                        for found in known.within(t.as_py() or "")]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("doc_id", "item_id", "start", "end", "edits"), r, strict=True)) for r in rows],
                    pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("start", pa.int32()),
                               ("end", pa.int32()), ("edits", pa.int32())]))

        return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(search, FOUND)

    return reduce(DataFrame.unionByName, map(pass_over, slices(items)))


def leaked_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark passages that each document holds."""
    return contaminated(input_table(spark, tables_dir, "documents"), input_table(spark, tables_dir, "benchmark"))


def telling_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The items that hardly any document would hold by chance, going by how common their words are in all documents.

    Letters of scripts without spaces count as words.
    """
    unspaced = "".join(f"\\x{{{first:x}}}-\\x{{{end - 1:x}}}" for first, end in UNSPACED)
    word = F.lit(rf"[{unspaced}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{unspaced}]]+")
    scratch = Scratch(docs.sparkSession, "words")
    of_text = F.explode(F.regexp_extract_all(F.lower("text"), word, F.lit(0))).alias("word")
    counts = scratch.store(docs.select(of_text).groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(1))).first()[0]
    share = F.coalesce("n", F.lit(1)) / total
    expected = F.exp(F.sum(F.log(share))) * total / max(1, docs.count())
    telling = items.select("text").distinct().select("text", of_text).join(counts, "word", "left") \
        .groupBy("text").agg(expected.alias("expected")).where(F.col("expected") < CHANCE)
    found = scratch.store(items.join(telling, "text", "left_semi"))
    scratch.drop(counts)
    return found


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without benchmark passages that can't be there by chance, all columns kept.

    Each row is judged by its own text.  An item such as a single common word gives no document away.
    """

    def clean(passages: Broadcast) -> Column:
        @F.arrow_udf("boolean")
        def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known = Passages(passages.value)
            for texts in batches:
                yield pa.array([next(iter(known.within(t.as_py() or "")), None) is None for t in texts], pa.bool_())

        return of(F.col("text"))

    return reduce(DataFrame.where, map(clean, slices(telling_items(docs, items))), docs)
