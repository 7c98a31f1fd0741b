"""Mixing sources to target weights over fixed-length blocks of words.

The documents of a source, laid end to end, are cut into blocks of equal
length.  Each source gets as many slots of the mix as its target holds blocks.
The slots of all sources are shuffled by a pseudorandom permutation and cut into
output shards of equal length, which draws multinomial source counts for the
shards, given the sources' totals.  A pseudorandom permutation of the source's block
numbers, a new one for each pass over the source, names the block of a slot, and
blocks are joined by their number.  All of it is made of DataFrame functions.

Defined results: a null source is a source of its own and comes last; a null or
empty text has no words and is never taken; rows with equal or null ids take part
each, and columns beside ``doc_id``, ``text`` and ``source`` do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.operators.position import running_total
from emberline.sources.tables import Scratch, input_table, numbered

WEIGHTS = (1, 2, 3)
MOST_PASSES = 3
BLOCK_WORDS = 128
SHARD_BLOCKS = 4096
#: Rounds of the permutation, and slots that one row unfolds into.
ROUNDS, CHUNK_SLOTS = 12, 10_000
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words, from (source, size) rows.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the sum of all sizes.  No target exceeds ``most_passes`` times its source's
    size; what is cut off goes to the others by weight.
    """
    everything = Window.partitionBy(F.lit(0))
    by_source = everything.orderBy(F.col("source").asc_nulls_last())
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = totals.select(
        "*", (F.col("source_size") * most_passes).alias("_most"),
        F.get(F.lit(list(weights)), (F.row_number().over(by_source) - 1) % len(weights)).alias("_weight"))
    # Sources reach their limit in the order of limit per weight.  Before the first one that
    # stays below it, the level is what is left of the sum per weight of those that remain.
    order = everything.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0))) \
        / F.sum("_weight").over(after)
    levels = weighed.withColumn("_level", level) \
        .withColumn("_free", F.col("_level") * F.col("_weight") <= F.col("_most"))
    final = F.max(F.when(F.col("_free"), F.struct(-F.col("_most") / F.col("_weight"), "_level"))).over(everything)["_level"]
    return levels.select("source", "source_size", F.least(
        F.col("_most").cast("double"), F.coalesce(final * F.col("_weight"), F.col("_most").cast("double"))).alias("target"))


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """Where a pseudorandom permutation of 0 .. ``size`` - 1, chosen by ``key``, sends ``index``.

    In each round an index and its mirror image swap places or stay, by a bit
    that both share; so every round is a permutation for any size.
    """
    def round_(x: Column, r: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(*key, r), size) - x, size)
        swap = F.xxhash64(*key, r, F.greatest(x, mirror)).bitwiseAND(F.lit(1)) == 1
        return F.when(swap, mirror).otherwise(x)

    return F.aggregate(F.lit(list(range(ROUNDS))), index, round_)


def mixed_blocks(targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """``source``, ``slot``, ``shard``, ``turn`` (pass over the source) and ``block`` of every slot of the mix."""
    sized = targets.where("source_size > 0").select(
        "source", F.ceil(F.col("source_size") / block_words).alias("_blocks"),
        F.floor(F.col("target") / F.col("source_size") * F.ceil(F.col("source_size") / block_words) + 0.5).alias("_slots"))
    everything = Window.partitionBy(F.lit(0))
    until = everything.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    chunks = sized.select("*", F.sum("_slots").over(everything).alias("_all"),
                          (F.sum("_slots").over(until) - F.col("_slots")).alias("_before")).where("_slots > 0").withColumn(
        "_from", F.explode(F.expr(f"sequence(0L, _slots - 1, {CHUNK_SLOTS}L)")))
    n = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    chunks = chunks.repartition(n, "source", "_from")
    last = F.least(F.col("_from") + CHUNK_SLOTS, F.col("_slots")) - 1
    slots = chunks.withColumn("slot", F.explode(F.sequence("_from", last)))
    turn = F.floor(F.col("slot") / F.col("_blocks"))
    place = permuted(F.col("_before") + F.col("slot"), F.col("_all"), F.lit(seed))
    return slots.select(
        "source", "slot", F.floor(place / SHARD_BLOCKS).alias("shard"), turn.alias("turn"),
        permuted(F.col("slot") % F.col("_blocks"), F.col("_blocks"), F.lit(seed), F.col("source"), turn).alias("block"))


def taken_pieces(docs: DataFrame, scratch: Scratch, block_words: int = BLOCK_WORDS, seed: int = SEED,
                 row: Column | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The sizes of all documents, the targets of all sources, and the pieces of documents in the mix.

    A piece has the ``doc_id``, the first word ``at`` within the document, the
    number of ``words``, and the ``turn`` and ``shard`` that it was drawn for.
    Sizes and pieces carry the number ``row`` of their document, a new one unless given.
    """
    row = F.monotonically_increasing_id() if row is None else row
    sizes = docs.select(row.alias("row"), "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    laid = scratch.store(running_total(sizes, scratch, "size", ["doc_id", "size", "row"], ["source"], "start"))
    targets = scratch.store(source_targets(laid))
    blocks = laid.where("size > 0").withColumn("block", F.explode(F.expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
    first = F.greatest(F.col("start"), F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    parts = blocks.select("row", "doc_id", "source", "block", (first - F.col("start")).alias("at"), (end - first).alias("words"))
    drawn = mixed_blocks(targets, block_words, seed)
    same = F.col("p.source").eqNullSafe(F.col("d.source")) & (F.col("p.block") == F.col("d.block"))
    # The slots unfold from a few rows, so their number is no reason to broadcast them.
    pieces = parts.alias("p").join(drawn.alias("d").hint("merge"), same).select(
        "row", "doc_id", "at", "words", "turn", "shard")
    return laid, targets, pieces


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, in all and for each output shard, beside its source's size and target."""
    sizes, targets, pieces = taken_pieces(input_table(spark, tables_dir, "documents"), Scratch(spark, "mix"))
    taken = pieces.groupBy("row", "shard").agg(F.sum("words").alias("words")).groupBy("row").agg(
        F.sum("words").alias("taken"), F.sort_array(F.collect_list(F.struct("shard", "words"))).alias("shards"))
    return sizes.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))) \
        .join(taken, "row", "left") \
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
                F.coalesce("shards", F.array().cast("array<struct<shard: bigint, words: bigint>>")).alias("shards"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: for each pass over its source, a document with the words taken in that pass.

    A document taken whole keeps its text as it is; of others the chosen words
    stand in their order, separated by spaces.  ``n_chars`` follows the text.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    rows = scratch.store(numbered(docs))
    sizes, _, pieces = taken_pieces(rows.select("row", "doc.doc_id", "doc.source", "doc.text"), scratch, row=F.col("row"))
    turns = pieces.groupBy("row", "turn").agg(
        F.sort_array(F.collect_list(F.struct("at", "words"))).alias("_parts"), F.sum("words").alias("_taken"))
    whole = turns.join(sizes.select("row", "size"), "row").select(
        "row", F.when(F.col("_taken") < F.col("size"), F.col("_parts")).alias("_parts"))
    # The outer list has one entry, which splits a text once and not for each of its parts.
    split = F.array(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    chosen = F.transform(split, lambda words: F.array_join(F.flatten(F.transform(
        "_parts", lambda p: F.slice(words, (p["at"] + 1).cast("int"), p["words"].cast("int")))), " "))[0]
    mixed = rows.join(whole, "row").select("doc.*", "_parts").withColumn(
        "text", F.when(F.col("_parts").isNull(), F.col("text")).otherwise(chosen))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast("long"))
    return mixed.select(*docs.columns)
