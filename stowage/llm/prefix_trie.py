"""Prefix trie of conversations: which beginnings are shared, and what caching them saves.

A node is a distinct sequence of first turns.  Turns are cut into blocks of ``BLOCK``, and
a block is known by one digest of all that was said up to its end.  Conversations are
first grouped by these digests.  Only where several blocks follow the same beginning are
their turns compared one by one, to find where they part.

A node is named after its smallest conversation.  Nodes of one name are the end of one
conversation's path, so what lies below a node is the sum over its member conversations of
what bears their names, less what lies above the node on its own conversation's path.
Subtree totals are thus plain sums over members, however deep or wide the trie.

A group of copies, a shared first turn or a long conversation may hold much of the table:
counts are aggregated before each shuffle, and joins leave such keys to adaptive execution.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowage.llm.positions import with_places
from stowage.session import work_dir

BLOCK = 8
ROOT = "root"
_WORD = r"[^\x20\x09-\x0D]+"
_IDS_IN_CHUNK = 256


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` (gapless from 1), ``said`` (digest of role and text) and ``words``.

    Turns follow ``turn``, nulls first; of equal ones, the smaller digest comes first.  Null
    roles and texts are empty.  Rows without a conv_id belong to no conversation and are
    left out.  Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256).alias("said"),
        F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words"))
    placed = with_places(turns, "conv_id", ["turn", "said"], "depth")
    return placed.select("conv_id", F.col("depth") + 1, "said", "words").toDF("conv_id", "depth", "said", "words")


def _blocks(turns: DataFrame) -> DataFrame:
    """One row per conversation and block: its turns, and the names of its first and last beginning.

    The name of what a conversation said up to a block's end adds up digests of each block
    and its number, so that it is a running sum.
    """
    grouped = turns.groupBy("conv_id", F.floor((F.col("depth") - 1) / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("depth", "said", "words"))).alias("turns"))
    digest = F.sha2(F.concat_ws(" ", F.col("block").cast("string"), F.col("turns.said")), 256)
    so_far = Window.partitionBy("conv_id").orderBy("block")

    def running(first: int) -> Column:
        number = F.conv(F.substring("digest", first, 15), 16, 10).cast("decimal(19,0)")
        return F.sum(number).over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    summed = grouped.withColumn("digest", digest).withColumns({"one": running(1), "two": running(16)})
    summed = summed.withColumn("whole", F.concat_ws("-", F.col("block") + 1, "one", "two"))
    named = summed.withColumns({"begin": F.coalesce(F.lag("whole").over(so_far), F.lit(ROOT)),
                                "is_last": F.lead("block").over(so_far).isNull()})
    end = F.when(F.size("turns") == BLOCK, F.col("whole")).otherwise(_name(F.col("begin"), F.col("turns.said")))
    return named.select("conv_id", "block", "turns", "begin", end.alias("end"), "is_last")


def _name(begin: Column, said: Column) -> Column:
    return F.sha2(F.concat(begin, F.array_join(said, "")), 256)


def _turn_by_turn(blocks: DataFrame, *carried: str) -> DataFrame:
    """Every beginning within distinct blocks: ``node``, ``parent``, ``depth`` and ``words``."""
    said = F.col("turns.said")
    names = F.transform(F.sequence(F.lit(1), F.size("turns")), lambda n: F.when(
        n == F.size("turns"), F.col("end")).otherwise(_name(F.col("begin"), F.slice(said, F.lit(1), n))))
    steps = F.arrays_zip(names.alias("node"), F.concat(F.array("begin"), names).alias("parent"),
                         F.col("turns.depth").alias("depth"), F.col("turns.words").alias("words"))
    cut = F.slice(steps, F.lit(1), F.size("turns"))
    return blocks.select("block", "forked", *carried, F.inline(cut))


def _refine(blocks: DataFrame, **totals: Column) -> DataFrame:
    """Nodes with ``totals`` over the blocks that share them; blocks without siblings need no grouping."""
    keys = ["node", "parent", "depth", "block", "words"]
    steps = _turn_by_turn(blocks, *totals)
    shared = steps.where("forked").groupBy(*keys).agg(*[total.alias(name) for name, total in totals.items()])
    return steps.where("not forked").select(*keys, *totals).unionByName(shared)


def _digest_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's ids, which arrive in order and in pieces."""
    node, digest = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch["node"], batch["ids"], strict=True):
            if name != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie of all ``conversations`` (``conv_id``), one row per node.

    ``turns`` is as ``number_turns`` gives it; conversations without turns are members of
    the root alone.  Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``
    (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens`` of
    the node's subtree, and ``ends_sha256``, the digest of the ids that end at the node.
    No conversations give no nodes.
    """
    spark, path = turns.sparkSession, work_dir(turns.sparkSession, "prefix-trie")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{path}/{name}")

    blocks = written(_blocks(turns), "blocks")
    distinct = blocks.groupBy("block", "begin", "end").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("turns").alias("turns"))
    distinct = written(distinct, "distinct")
    later = distinct.where("block > 0")
    forks = later.groupBy("begin").agg((F.count(F.lit(1)) > 1).alias("forked"))
    distinct = (later.join(forks, "begin")
                .unionByName(distinct.where("block = 0").withColumn("forked", F.lit(True))))

    ids = conversations.select("conv_id").where(F.col("conv_id").isNotNull()).distinct()
    root = (ids.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
            .select(F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"),
                    F.lit(0).cast("long").alias("depth"), F.lit(-1).cast("long").alias("block"),
                    F.lit(0).cast("long").alias("words"), "n_convs", "conv_id"))
    nodes = written(_refine(distinct, n_convs=F.sum("n_convs"), conv_id=F.min("conv_id")).unionByName(root), "nodes")

    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    saved = (F.col("n_convs") - 1) * F.col("words")
    known = written(nodes.join(children, "node", "left").withColumns(
        {"n_children": F.coalesce("n_children", F.lit(0)), "saved": saved}), "known")

    named = known.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    by_block = (blocks.select("conv_id", "end").join(named, "conv_id")
                .groupBy("end").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")))
    below = _refine(distinct.drop("n_convs", "conv_id").join(by_block, "end", "left")
                    .fillna(0, ["saved", "leaves"]), saved=F.sum("saved"), leaves=F.sum("leaves"))
    below = below.select("node", F.col("saved").alias("saved_by_members"), "leaves").unionByName(
        named.agg(F.sum("saved").alias("saved_by_members"), F.sum("leaves").alias("leaves"))
        .select(F.lit(ROOT).alias("node"), "saved_by_members", "leaves"))

    earlier_blocks = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    in_block = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    above = known.groupBy("conv_id", "block").agg(F.sum("saved").alias("of_block")).select(
        "conv_id", "block", F.coalesce(F.sum("of_block").over(earlier_blocks), F.lit(0)).alias("above_block"))
    known = known.withColumn("in_block", F.coalesce(F.sum("saved").over(in_block), F.lit(0)))

    without_turns = ids.join(blocks.where("block = 0").select("conv_id"), "conv_id", "left_anti")
    ends = (blocks.where("is_last").select("conv_id", F.col("end").alias("node"))
            .unionByName(without_turns.withColumn("node", F.lit(ROOT))))
    chunks = ends.groupBy("node", F.floor(F.col("conv_id") / _IDS_IN_CHUNK).alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    digests = (chunks.repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids")
               .mapInPandas(_digest_ids, "node string, ends_sha256 string"))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (known.join(above, ["conv_id", "block"]).join(below, "node").join(digests, "node", "left")
            .join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
                    (F.col("saved_by_members") - F.col("above_block") - F.col("in_block")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
