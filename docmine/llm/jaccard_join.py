"""Similarity join on the Jaccard similarity of word n-grams, by chosen paths.

In each run every set of n-grams chooses the token that a random order puts first, and sets that chose the
same token share a bucket; two sets do so with a chance equal to their similarity. Buckets with
too many sets are split again by a second chosen token. What is left is compared exactly, all
against all. Runs repeat until a pair at the threshold has met with the target recall.

Equal sets are joined first and count as one. A bucket is skipped if one earlier run had all its
sets together, and a pair counts only in the first run in which it met, so links are summed
without listing pairs. Large buckets are compared in blocks of bounded size on different
tasks. Comparing is numpy work inside grouped tasks; everything that moves sets is a join or grouping.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce
from operator import or_
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmine.operators.graph import connected_components
from docmine.session import ensure_checkpoint_dir

DEPTH = 2
CROWDED = 64
BLOCK = 256
COLUMNS = 8192


def shingle_hashes(text: str | None, n: int) -> np.ndarray:
    """Distinct sorted hashes of the n-grams of ASCII-space-separated words.

    A shorter text is one n-gram by itself; null and blank texts have none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if not words:
        return np.zeros(0, np.uint32)
    codes = np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(1)
    size = max(len(words) - n + 1, 1)
    h = np.full(size, len(words) if len(words) < n else n, np.uint64)
    for k in range(min(n, len(words))):
        h = (h ^ codes[k:k + size]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return np.unique((h * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(32)).astype(np.uint32)


def runs_for(similarity: float, recall: float) -> int:
    """Runs after which a pair at the threshold has met with at least this chance."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity ** DEPTH + 1e-12)))


def _paths(tokens: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The chosen tokens of one set: a row for each run, with a path for each depth."""
    wide = tokens.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(1)
    wide ^= wide >> np.uint64(32)
    chosen = np.array([[(wide * order).min() for order in run] for run in orders], np.uint64)
    for depth in range(1, DEPTH):
        chosen[:, depth] ^= chosen[:, depth - 1] * np.uint64(0x94D049BB133111EB)
    return (chosen ^ (np.arange(len(orders), dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))[:, None]).view(np.int64)


def _orders(runs: int) -> np.ndarray:
    return np.random.default_rng(11).integers(0, 1 << 63, (runs, DEPTH), np.uint64) * np.uint64(2) + np.uint64(1)


def compare(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """New links of one block: for each set the number of linked documents, and a neighbour.

    ``side`` 2 marks sets that stand in both halves of the block; other pairs are compared
    across halves only. The neighbours connect all sets that the new links connect.
    """
    sets = [np.frombuffer(x, np.uint32) for x in group["tokens"]]
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    tokens, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    number = np.cumsum(uses > 1) - 1
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int((uses > 1).sum()), COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        part = np.zeros((len(sets), min(COLUMNS, int(column[-1]) - low + 1)), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        both += part @ part.T
    linked = both >= similarity * (sizes[:, None] + sizes - both) - 1e-4
    side = group["side"].to_numpy()
    linked &= (side[:, None] != side) | (side[:, None] == 2)
    np.fill_diagonal(linked, False)
    run = int(group["run"].iloc[0])
    buckets = np.array(group["buckets"].tolist(), np.int64)  # 0: alone in that run
    for own in buckets.T[:run]:
        linked &= (own[:, None] != own) | (own == 0)
    links = linked @ group["copies"].to_numpy()
    root = np.arange(len(sets))
    while True:  # the smallest index that can be reached
        step = np.minimum(root, np.where(linked, root, len(sets)).min(axis=1))
        if (step == root).all():
            break
        root = step
    keys = group["set_key"].to_numpy()
    found = links > 0
    return pd.DataFrame({"set_key": keys[found], "links": links[found], "neighbour": keys[root[found]]})


def jaccard_join(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                 similarity: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """One row per document: ``doc_id, class_id, n_links``.

    ``n_links`` counts the other documents whose n-grams are at least ``similarity`` alike.
    ``class_id`` is the smallest id that links lead to. Null and blank texts are linked to nothing and
    are classes of their own. Repeated rows are documents of their own; null ids stay null.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    runs = runs_for(similarity, recall)
    orders = _orders(runs)

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_hashes(t, n) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "text_key": batch["text_key"],
                "set_key": [hashlib.blake2b(s.tobytes(), digest_size=12).hexdigest() if len(s) else None for s in sets],
                "paths": [_paths(s, orders).ravel() if len(s) else None for s in sets]})

    id_type = docs.select(F.col(id_col).alias("doc_id")).schema["doc_id"].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.md5(text_col).alias("text_key"))
    rows = texts.mapInPandas(choose, f"doc_id {id_type}, text_key string, set_key string, paths array<bigint>").checkpoint()
    sets = (rows.where("set_key IS NOT NULL").groupBy("set_key")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("text_key").alias("text_key"), F.first("paths").alias("paths"),
                 F.min("doc_id").alias("first_id")).checkpoint())

    # split crowded buckets by the next token of the path; sets alone in a bucket are done
    path = lambda depth: F.get("paths", F.col("run") * DEPTH + depth)
    open_rows = sets.select("set_key", "paths", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"))
    open_rows = open_rows.select("set_key", "run", *[path(d).alias(f"path{d}") for d in range(DEPTH)])
    settled = []
    for depth in range(DEPTH):
        name = f"path{depth}"
        sizes = open_rows.groupBy(name).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        met = open_rows.join(sizes, name)
        last = depth == DEPTH - 1
        settled.append(met.where(F.lit(last) | (F.col("size") <= CROWDED))
                       .select("set_key", "run", F.col(name).alias("bucket")))
        open_rows = met.where(F.col("size") > CROWDED).drop("size")
    of_run = [F.max(F.when(F.col("run") == r, F.col("bucket"))).alias(f"b{r}") for r in range(runs)]
    places = (reduce(DataFrame.union, settled).groupBy("set_key").agg(*of_run)
              .select("set_key", F.array(*[F.coalesce(f"b{r}", F.lit(0)) for r in range(runs)]).alias("buckets"))
              .checkpoint())

    members = (places.select("set_key", "buckets", F.posexplode("buckets").alias("run", "bucket"))
               .where("bucket != 0"))
    of = lambda r: F.get("buckets", F.lit(r))
    together = [(F.min(of(r)) == F.max(of(r))) & (F.min(of(r)) != 0) & (F.first("run") > r) for r in range(runs)]
    needed = (members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), reduce(or_, together).alias("known"))
              .where("size > 1 AND NOT known").select("bucket", F.ceil(F.col("size") / BLOCK).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        "bucket", "run", F.least("part", other).alias("low"), F.greatest("part", other).alias("high"),
        F.when(F.col("part") == other, 2).when(F.col("part") < other, 0).otherwise(1).alias("side")))
    tasks = (members.join(needed, "bucket").withColumn("part", part)
             .groupBy("set_key").agg(F.flatten(F.collect_list(blocks)).alias("blocks"))
             .join(places, "set_key").join(sets.select("set_key", "copies", "text_key"), "set_key"))

    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shingle_hashes(t, n).tobytes() for t in batch])

    once = texts.select("text_key", "text").groupBy("text_key").agg(F.first("text").alias("text"))
    wide = (once.join(tasks, "text_key")
            .select("set_key", "copies", "buckets", "blocks", F.pandas_udf(tokens, "binary")("text").alias("tokens"))
            .select("set_key", "copies", "buckets", "tokens", F.inline("blocks")))
    found = (wide.groupBy("bucket", "low", "high").applyInPandas(
        lambda group: compare(group, similarity), "set_key string, links bigint, neighbour string").checkpoint())

    classes = connected_components(found.where("set_key != neighbour").select(
        F.col("set_key").alias("src"), F.col("neighbour").alias("dst")))
    linked = found.groupBy("set_key").agg(F.sum("links").alias("links"))
    known = (sets.select("set_key", "copies", "first_id").join(linked, "set_key", "left")
             .join(classes.withColumnRenamed("node", "set_key"), "set_key", "left")
             .withColumn("component", F.coalesce("component", "set_key")))
    firsts = known.groupBy("component").agg(F.min("first_id").alias("class_id"))
    of_set = known.join(firsts, "component").select(
        "set_key", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (rows.select("doc_id", "set_key").join(of_set, "set_key", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))
