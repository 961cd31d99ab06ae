"""The tree of conversation beginnings: which first turns conversations share, and what sharing them saves.

Turns become ids that hold their place, and the first ``width`` ids of a conversation stand in columns
beside each other. One ``ROLLUP`` over these columns counts the conversations behind every beginning, and its
``grouping_id`` tells how many turns the beginning has. Longer conversations go on in further blocks of
columns, each keyed by the node in which the block before it ends.

The id of a node is the exclusive or of its turns' ids, so that every block knows its key without waiting
for the one before it. A second ``ROLLUP``, over the nodes, adds up subtrees. Blocks hand their sums upwards by pointer
doubling, which takes a logarithm of their number in rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmine.session import ensure_checkpoint_dir

WIDTH = 8


def _joined(*ids: Column) -> Column:
    """The exclusive or of 128-bit ids; missing ones change nothing."""
    part = lambda name: reduce(lambda x, y: x.bitwiseXOR(y), [F.coalesce(i[name], F.lit(0).cast("bigint")) for i in ids])
    return F.struct(part("a").alias("a"), part("b").alias("b"))


def _rollup(rows: DataFrame, width: int, sums: str) -> DataFrame:
    """``sums`` for every beginning within every block; ``level`` counts its turns in the block."""
    turns = ", ".join(f"t{k}" for k in range(width))
    found = rows.sparkSession.sql(
        f"SELECT block, prior, {turns}, {width} - bit_count(grouping_id()) AS level, {sums} "
        f"FROM {{rows}} GROUP BY block, prior, ROLLUP({turns})", rows=rows)
    last = F.coalesce(*[F.when(F.col("level") == k + 1, F.col(f"t{k}")) for k in range(width)])
    # shorter conversations roll up to beginnings that they don't have; the key of a later block is a node already
    return found.withColumn("last", last).where("last IS NOT NULL OR (level = 0 AND block = 0)")


def turn_blocks(turns: DataFrame, conversations: DataFrame, width: int) -> DataFrame:
    """``conv_id, block, prior, t0…, ends``: a row for every ``width`` turns, and one if there are none."""
    content = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    told = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *[F.xxhash64(F.lit(seed), *content).alias(name) for seed, name in ((1, "a"), (2, "b"))],
        F.octet_length(content[1]).cast("bigint").alias("size"))
    own = Window.partitionBy("conv_id")
    placed = (told.withColumn("place", F.row_number().over(own.orderBy(F.asc_nulls_first("turn"), "a", "b")) - 1)
              .select("conv_id", (F.col("place") / width).cast("int").alias("block"), (F.col("place") % width).alias("slot"),
                      F.struct(F.xxhash64("place", "a", "b").alias("a"), F.xxhash64("b", "a", "place").alias("b"), "size").alias("id")))
    blocks = placed.groupBy("conv_id", "block").agg(
        *[F.max(F.when(F.col("slot") == k, F.col("id"))).alias(f"t{k}") for k in range(width)])
    before = own.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = _joined(*[F.col(f"t{k}") for k in range(width)])
    earlier = [F.coalesce(F.bit_xor(whole[name]).over(before), F.lit(0).cast("bigint")).alias(name) for name in ("a", "b")]
    blocks = (blocks.withColumn("prior", F.struct(*earlier))
              .withColumn("ends", F.lead("block").over(own.orderBy("block")).isNull()))
    everyone = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(blocks, "conv_id", "left")
    nothing = F.struct(*[F.lit(0).cast("bigint").alias(name) for name in ("a", "b")])
    return everyone.select("conv_id", F.coalesce("block", F.lit(0)).alias("block"), F.coalesce("prior", nothing).alias("prior"),
                           *[f"t{k}" for k in range(width)], F.coalesce("ends", F.lit(True)).alias("ends"))


def id_digests(members: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the digest of the ids in each group, ascending and joined by commas.

    Ids are read in order and digested as they come, so a group of any size needs no more memory than one batch.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            a, b = batch["a"].to_numpy(), batch["b"].to_numpy()
            starts = np.concatenate([[0], np.flatnonzero((np.diff(a) != 0) | (np.diff(b) != 0)) + 1, [len(a)]])
            done, ids = [], batch["conv_id"].astype(str).to_numpy()
            for low, high in zip(starts[:-1], starts[1:]):
                if low == high:
                    continue
                text = ",".join(ids[low:high]).encode()
                if (a[low], b[low]) == node:
                    state.update(b"," + text)
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (a[low], b[low]), hashlib.sha256(text)
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["a", "b", "ends_sha256"])

    ordered = members.select("node.a", "node.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return ordered.mapInPandas(digest, "a bigint, b bigint, ends_sha256 string").select(
        F.struct("a", "b").alias("node"), "ends_sha256")


def _block_sums(nodes: DataFrame, deepest: int) -> DataFrame:
    """``node, leaves_below, saved_below``: what all blocks below each node that a block goes on from hold."""
    heads = nodes.groupBy("block", "prior").agg(F.sum("leaf").alias("leaves"), F.sum("saved").alias("saved")).where("block > 0")
    above = nodes.where("block < %d" % deepest).select(F.col("node").alias("prior"), F.when(F.col("block") > 0, F.col("prior")).alias("up"))
    state = heads.join(above, "prior").select(F.col("prior").alias("head"), "up", "leaves", "saved").checkpoint()
    for _ in range(deepest.bit_length()):
        handed = state.where("up IS NOT NULL").groupBy("up").agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        further = state.select(F.col("head").alias("up"), F.col("up").alias("next"))
        state = (state.join(further, "up", "left").join(handed.withColumnRenamed("up", "head"), "head", "left")
                 .select("head", F.col("next").alias("up"), (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
                         (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")).checkpoint())
    return state.select(F.col("head").alias("node"), F.col("leaves").alias("leaves_below"), F.col("saved").alias("saved_below"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, width: int = WIDTH) -> DataFrame:
    """One row for each distinct sequence of first turns, and one for the root, which has none.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name ids that have no turns and count for the
    root only. Turns are ordered by number, those without one first, equal numbers by content. Null roles and texts are
    empty; rows without ``conv_id`` belong to no conversation. Without conversations there are no rows.

    A node is named by its smallest member ``conv_id`` and its ``depth``. ``n_convs`` counts the conversations that begin
    with it, ``n_leaves`` the childless nodes of its subtree, itself included, ``saved_tokens`` the bytes of text that storing the subtree's
    shared turns once saves. ``ends_sha256`` digests the ids of the conversations that end in it.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    columns = [f"t{k}" for k in range(width)]
    blocks = turn_blocks(turns, turns if conversations is None else conversations, width).checkpoint()
    found = _rollup(blocks, width, "count(*) AS n_convs, min(conv_id) AS conv_id")
    node = _joined(F.col("prior"), *[F.col(c) for c in columns])
    nodes = (found.withColumn("node", node).withColumn("parent", F.when(F.col("last").isNotNull(), _joined(F.col("node"), F.col("last"))))
             .withColumn("depth", (F.col("block") * width + F.col("level")).cast("bigint")).checkpoint())

    children = nodes.where("parent IS NOT NULL").groupBy("parent").agg(F.count(F.lit(1)).alias("n_children"))
    nodes = (nodes.join(children.withColumnRenamed("parent", "node"), "node", "left")
             .withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("bigint"))
             .withColumn("leaf", (F.col("n_children") == 0).cast("bigint"))
             .withColumn("saved", (F.col("n_convs") - 1) * F.coalesce("last.size", F.lit(0))).checkpoint())
    own = nodes.select("node", "block", "prior", *columns, "leaf", "saved")
    deepest = nodes.agg(F.max("block")).first()[0] or 0
    if deepest:
        own = (own.join(_block_sums(own, deepest), "node", "left")
               .withColumn("leaf", F.col("leaf") + F.coalesce("leaves_below", F.lit(0)))
               .withColumn("saved", F.col("saved") + F.coalesce("saved_below", F.lit(0))))
    subtrees = _rollup(own, width, "sum(leaf) AS n_leaves, sum(saved) AS saved_tokens").select(
        node.alias("node"), "n_leaves", "saved_tokens")

    digests = id_digests(blocks.where("ends").select(node.alias("node"), "conv_id"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(subtrees, "node").join(digests, "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
