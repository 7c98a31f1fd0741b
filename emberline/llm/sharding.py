"""Resharding by minimum-cost flow: equal shards with the fewest bytes moved.

Every old shard is made of blocks: single large documents, and buckets of small
ones.  A flow from old shard sizes to new capacities, in which only bytes that
leave their shard cost anything, says how much goes where; blocks, largest
first, then fill these amounts.  Only the table of blocks, whose length is
bounded by the number of shards, reaches the driver.

Defined results: a null text has no bytes; rows repeated with one id are placed
alike; documents with a null old shard form an old shard of their own; columns of
any name travel in the struct ``doc``.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.position import running_total
from emberline.sources.tables import Scratch, input_table, scratch_path

ROW_BYTES = 8
#: Blocks that a shard of the new size is made of.
BLOCKS_PER_SHARD = 512
#: Groups of sources that documents are stored by at first.
OLD_SHARDS = 96


def least_cost_flow(supply: list[int], room: list[int], cost: list[list[int]]) -> list[list[int]]:
    """Amounts from each supplier to each place that move all of ``supply`` at the least cost.

    Repeats the cheapest path that still has room; a path may take back what
    an earlier one placed.  ``room`` must hold all of the supply.
    """
    n, m = len(supply), len(room)
    flow, left, free = [[0] * m for _ in range(n)], list(supply), list(room)
    while any(left):
        # Distances from any supplier with something left, over suppliers (0 .. n-1) and places (n ..).
        far = float("inf")
        dist, via = [0 if x else far for x in left] + [far] * m, [-1] * (n + m)
        changed = True
        while changed:
            changed = False
            for i in range(n):
                for j in range(m):
                    if dist[i] + cost[i][j] < dist[n + j]:
                        dist[n + j], via[n + j], changed = dist[i] + cost[i][j], i, True
                    if flow[i][j] and dist[n + j] - cost[i][j] < dist[i]:
                        dist[i], via[i], changed = dist[n + j] - cost[i][j], n + j, True
        end = min((j for j in range(m) if free[j]), key=lambda j: dist[n + j])
        path = [n + end]
        while via[path[-1]] >= 0:
            path.append(via[path[-1]])
        steps = list(zip(path[1:], path, strict=False))
        amount = min([free[end], left[path[-1]], *(flow[b][a - n] for a, b in steps if a >= n)])
        for a, b in steps:
            if a < n:
                flow[a][b - n] += amount
            else:
                flow[b][a - n] -= amount
        free[end] -= amount
        left[path[-1]] -= amount
    return flow


def placed(blocks: list[tuple[str, str, int]], shards: int) -> list[tuple[str, str, int]]:
    """(old shard, block, new shard) of each (old shard, block, bytes)."""
    old = sorted({b[0] for b in blocks})
    supply = defaultdict(int)
    for name, _, size in blocks:
        supply[name] += size
    room = [-(-sum(supply.values()) // shards)] * shards
    cost = [[int(i != j) for j in range(shards)] for i in range(len(old))]
    flow = least_cost_flow([supply[x] for x in old], room, cost)
    quota, number, out = {x: list(f) for x, f in zip(old, flow, strict=True)}, {x: i for i, x in enumerate(old)}, []
    for name, block, size in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        # The shard that is owed most by this old one; of those that can't take the block whole, the emptiest.
        open_ = [j for j in range(shards) if flow[number[name]][j]]
        to = max(open_, key=lambda j: (quota[name][j] >= size, min(quota[name][j], room[j]), -j)) if open_ \
            else max(range(shards), key=lambda j: room[j])
        if room[to] < size:
            to = max(range(shards), key=lambda j: room[j])
        quota[name][to] -= size
        room[to] -= size
        out.append((name, block, to))
    return out


def resharded(docs: DataFrame, old: Column, shards: int) -> DataFrame:
    """``doc``, the row as a struct, ``size``, its bytes, and ``shard``, its new shard.

    The flow is solved on one machine in a time that grows with the number of
    old shards, so ``old`` should have some hundred values at most.
    """
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES).alias("size"),
        F.coalesce(old.cast("string"), F.lit("")).alias("_old"))
    narrow = sized.select("doc_id", "_old", "size")
    totals = narrow.groupBy("_old").agg(F.sum("size").alias("_bytes")).collect()
    grain = max(1, sum(r["_bytes"] for r in totals) // (shards * BLOCKS_PER_SHARD))
    buckets = F.create_map(*[F.lit(x) for r in totals for x in (r["_old"], r["_bytes"] // grain + 1)]) if totals else F.lit(None)
    # A document above the grain is a block; there are no more of these than grains in the whole.
    block = F.when(F.col("size") > grain, F.concat(F.lit("d"), F.xxhash64("doc_id").cast("string"))).otherwise(
        F.concat(F.lit("b"), F.pmod(F.xxhash64("doc_id"), buckets[F.col("_old")] if totals else F.lit(1)).cast("string")))
    blocks = narrow.withColumn("_block", block).groupBy("_old", "_block").agg(F.sum("size").alias("_bytes")).collect()
    moves = docs.sparkSession.createDataFrame(
        placed([tuple(r) for r in blocks], shards), "_old string, _block string, shard int")
    # As many rows as blocks, a number bounded above.
    return sized.withColumn("_block", block).join(F.broadcast(moves), ["_old", "_block"]).select("doc", "size", "shard")


def write_shards(rows: DataFrame, path: str) -> None:
    """Write rows to a folder for each ``shard``, in as many files as its bytes ask for."""
    rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal the documents, stored by groups of sources, out to 24 shards of equal bytes, and list them as read back."""
    docs = input_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    path = scratch_path(spark, "shards")
    write_shards(resharded(docs, F.pmod(F.xxhash64("source"), F.lit(OLD_SHARDS)), 24), path)
    stored = spark.read.schema("doc struct<doc_id: long, text: string, source: string>, size long, shard int").parquet(path).select(
        "doc.doc_id", "size", F.crc32(F.coalesce("doc.text", F.lit("")).cast("binary")).alias("text_crc32"), "shard",
        F.lit(1).alias("_one"))
    numbered = running_total(stored, Scratch(spark, "slots"), "_one", ["doc_id", "text_crc32"], ["shard"], "slot")
    return numbered.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                           F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
