"""The prefix tree of conversations: which ones begin alike, and how much text that shares.

A node is a sequence of first turns (role and text) that some conversation
begins with; the root is the sequence of none.  Conversations are members of
every node that they begin with.

A digest stands for each prefix.  A count-min sketch of all digests never
counts too few, so a prefix that it counts once belongs to one conversation:
its node is told on the spot.  Only prefixes that may be shared are grouped
exactly, and only their digests are shuffled, never texts.  The sketch has a
fixed size; where it gets crowded more prefixes are grouped, with equal results.

Sums over subtrees need no walk through the tree.  The smallest member of a
node owns it, and a conversation owns every node from some depth on.  So a
subtree's leaves are the members that own the node they end in, and its saved
text is the text of its members from there to the depth where they own nodes.

Defined results: a null role or text is empty; turns of equal number are taken
by role and text; a null ``conv_id`` is left out; no conversations give no
nodes; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.turns import batches_of, each_conversation, in_order
from emberline.sources.tables import Scratch

ROOT = hashlib.blake2b(b"", digest_size=16).digest()
PREFIXES = "conv_id long, depth long, node binary, above binary, before long, chars long, last boolean"


def prefix_digests(turns: DataFrame) -> DataFrame:
    """Each conversation's prefixes, the empty one left out.

    ``above`` is the digest one turn shorter, ``chars`` the length of the last
    text, ``before`` that of the texts before it; ``last`` marks the whole
    conversation.
    """
    told = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def read(conv_id: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        above, before, held = ROOT, 0, None
        for depth, (_, _, role, text) in enumerate(rows, 1):
            if held:
                yield *held, False
            told = role.encode()
            node = hashlib.blake2b(b"%b%d:%b%b" % (above, len(told), told, text.encode()), digest_size=16).digest()
            held = (conv_id, depth, node, above, before, len(text))
            above, before = node, before + len(text)
        yield *held, True

    return each_conversation(in_order(told, "role", "text"), read, PREFIXES)


def cells(digests: pa.Array, width: int) -> list[np.ndarray]:
    """The cell of each digest in both rows of a sketch."""
    halves = np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 2)
    return [(halves[:, row] % width).astype(np.int64) for row in (0, 1)]


def count_min(prefixes: DataFrame, width: int) -> np.ndarray:
    """Count-min sketch of the prefixes' digests: two rows of ``width`` counts, which stop at 2."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros((2, width), np.uint8)
        for b in batches:
            for counts, places in zip(sketch, cells(b["node"], width), strict=True):
                places, n = np.unique(places, return_counts=True)
                counts[places] = np.minimum(counts[places] + n, 2)
        yield from batches_of([(zlib.compress(sketch, 1),)], pa.schema([("sketch", pa.binary())]))

    def merged(a: bytes, b: bytes) -> bytes:
        return zlib.compress(np.minimum(np.frombuffer(zlib.decompress(a), np.uint8)
                                        + np.frombuffer(zlib.decompress(b), np.uint8), 2), 1)

    parts = prefixes.select("node").mapInArrow(count, "sketch binary").rdd.map(lambda row: bytes(row[0]))
    none = zlib.compress(bytes(2 * width), 1)
    return np.frombuffer(zlib.decompress(parts.treeAggregate(none, merged, merged)), np.uint8).reshape(2, width)


def screened(prefixes: DataFrame, width: int) -> DataFrame:
    """Prefixes with ``alone`` and ``above_alone``: whether the sketch proves that one conversation has them."""
    spark = prefixes.sparkSession
    sketch = spark.sparkContext.broadcast(count_min(prefixes, width))

    @F.arrow_udf("boolean")
    def alone(digests: pa.Array) -> pa.Array:
        first, second = cells(digests, width)
        return pa.array(np.minimum(sketch.value[0, first], sketch.value[1, second]) == 1)

    return prefixes.select("*", alone("node").alias("alone"),
                           (alone("above") & (F.col("depth") > 1)).alias("above_alone"))


def member_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256`` of the ids, in order and comma-joined, of the conversations that end in each node."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told() -> Iterable[tuple]:
            node, joined = None, None
            for b in batches:
                for at, conv_id in zip(b["node"].to_pylist(), b["conv_id"].to_pylist(), strict=True):
                    if at == node:
                        joined.update(b",%d" % conv_id)
                        continue
                    if node:
                        yield node, joined.hexdigest()
                    node, joined = at, hashlib.sha256(b"%d" % conv_id)
            if node:
                yield node, joined.hexdigest()

        return batches_of(told(), pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))

    return ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id") \
        .mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, width: int = 1 << 22) -> DataFrame:
    """One row per node of the tree.

    ``conversations`` may name further ones, in ``conv_id``, that have no turns.
    ``conv_id`` is the node's smallest member and ``parent_conv_id`` that of the
    node one turn shorter; ``n_convs``, ``n_children`` and ``n_leaves`` count
    members, nodes one turn longer and childless nodes below (itself included);
    ``saved_tokens`` is the text, in code points, that storing each node once
    saves in its subtree; ``ends_sha256`` is a digest of the members that end there.
    ``width`` sets the sketch's size, two bytes for each unit.
    """
    scratch = Scratch(turns.sparkSession, "prefixes")
    raw = scratch.store(prefix_digests(turns))
    told = scratch.store(screened(raw, width))
    ids = told.where("last").select("conv_id", (F.col("before") + F.col("chars")).alias("total"), F.lit(False).alias("turnless"))
    if conversations is not None:
        more = conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).cast("long").alias("total"), F.lit(True).alias("turnless"))
        ids = ids.unionByName(more).groupBy("conv_id").agg(F.max("total").alias("total"), F.min("turnless").alias("turnless"))
    ids = scratch.store(ids)
    # The root is a prefix of every conversation.
    roots = ids.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("above"),
                       F.lit(0).cast("long").alias("before"), F.col("turnless").alias("last"))
    # A crowded sketch may doubt a prefix whose parent is proven to be one conversation's; that parent isn't grouped.
    shared = told.where("NOT alone").withColumn("above", F.when(~F.col("above_alone"), F.col("above"))) \
        .select(*roots.columns).unionByName(roots)

    # Owners: where a conversation starts to own nodes, the text before that, and whether it owns the node of its end.
    grouped = shared.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
                                         F.min("before").alias("before"), F.min("last").alias("leaf"))
    single = told.where("alone").select("conv_id", "depth", "before", F.col("last").alias("leaf"))
    owners = grouped.select(*single.columns).unionByName(single).groupBy("conv_id").agg(
        F.min("depth").alias("owns_from"), F.min("before").alias("copied"), F.max("leaf").alias("leaf"))
    owners = scratch.store(ids.join(owners, "conv_id", "left").select(
        "conv_id", "owns_from", F.coalesce("copied", "total").alias("copied"), F.coalesce("leaf", F.lit(False)).alias("leaf")))

    child = ~F.col("last") & F.coalesce(F.col("owns_from") <= F.col("depth") + 1, F.lit(False))
    nodes = shared.join(owners, "conv_id").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("above").alias("above"),
        F.count(F.lit(1)).alias("n_convs"), F.count_if(child).alias("n_children"), F.count_if("leaf").alias("n_leaves"),
        F.sum(F.greatest(F.col("copied") - F.col("before"), F.lit(0))).alias("saved_tokens"))
    none = F.sha2(F.lit("").cast("binary"), 256)
    nodes = scratch.store(nodes.join(member_digests(shared.where("last")), "node", "left")
                          .withColumn("ends_sha256", F.coalesce("ends_sha256", none)))

    own = F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)
    tails = told.where("alone").select(
        "conv_id", "depth", F.when(~F.col("above_alone"), F.col("above")).alias("above"), F.lit(1).cast("long").alias("n_convs"),
        (~F.col("last")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"), F.when(F.col("last"), own).otherwise(none).alias("ends_sha256"))
    parents = nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    every = nodes.select(*tails.columns).unionByName(tails)
    inside = every.where("above IS NULL").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    return inside.unionByName(every.join(parents, "above").select(*inside.columns)).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
