"""Remove every passage of 400 bytes or more that occurs elsewhere in the corpus.

Rolling-hash triggers parse the texts: the place with the smallest hash among all 16-byte windows of a
400-byte string is the string's trigger. It depends on the string alone, so all copies of a string
have their trigger at the same offset, and the strings that share a trigger differ only in that offset.

Strings are sorted by what surrounds their triggers, a cell of up to 128 neighbouring offsets at a
time. A cell has a core that all its strings contain, and a hull that contains them all. In the order
by core and then hull, a cell next to an equal hull repeats wholly, and one without an equal core
nowhere. Only the strings of the cells in between, at the ends of copied passages, are sorted one by one.

A text is known by its hash, so repeated documents are repeats of each other's whole text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRAM = 16
CELL = 128
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
LETTERS = np.random.default_rng(3).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


class RangeHashes:
    """64-bit hashes of any byte ranges of one text, from one running sum."""

    def __init__(self, data: bytes):
        n = len(data)
        if len(_powers[0]) <= n:
            for k, base in enumerate((BASE, INVERSE)):
                steps = np.full(2 * n + 1, base, np.uint64)
                steps[0] = 1
                _powers[k] = np.cumprod(steps)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(LETTERS[np.frombuffer(data, np.uint8)] * _powers[0][:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * _powers[1][start])


def triggers(hashes: RangeHashes, n: int, length: int) -> np.ndarray:
    """For each string of ``length`` bytes, by start, the place of its trigger."""
    at = np.arange(n - GRAM + 1)
    low = (hashes.of(at, at + GRAM) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width, places = 1, length - GRAM + 1
    while 2 * width <= places:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < places:
        low = np.minimum(low[:len(low) - places + width], low[places - width:])
    return (low & np.uint64(0xFFFFFFFF)).astype(np.int64)


def cells(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """``first, last, core, hull``: runs of starts ``first`` to ``last`` whose strings share a cell."""
    n = len(data)
    hashes = RangeHashes(data)
    trigger = triggers(hashes, n, length)
    start = np.arange(len(trigger))
    cell = (trigger - start) // CELL
    change = np.flatnonzero((np.diff(trigger) != 0) | (np.diff(cell) != 0)) + 1
    first, last = np.concatenate([[0], change]), np.concatenate([change - 1, [len(trigger) - 1]])
    at, cell = trigger[first], cell[first]
    near = cell * CELL
    far = np.minimum(near + CELL - 1, length - GRAM)
    left, right = np.maximum(at - far, 0), np.minimum(at - near + length, n)
    core = hashes.of(at - near, at - far + length) + cell.astype(np.uint64) * np.uint64(BASE)
    shape = ((at - left) * 4096 + right - at).astype(np.uint64) * np.uint64(INVERSE)
    return first, last, core.view(np.int64), _mix(hashes.of(left, right) ^ shape).view(np.int64)


def stacked(parts: list[tuple[np.ndarray, ...]], names: str, rows: list[tuple]) -> pd.DataFrame:
    """The arrays of each part below each other, with the values of its row beside them."""
    columns = [np.concatenate(x) for x in zip(*parts)]
    sizes = [len(part[0]) for part in parts]
    columns += [np.repeat(np.array(x), sizes) for x in zip(*rows)]
    return pd.DataFrame(dict(zip(names.split(), columns, strict=True)))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``.

    Every byte goes that lies in a string of ``length`` bytes which also starts anywhere else, in the same
    document or another; overlaps count. ``kept`` holds the remaining UTF-8 bytes, which may end
    within a character. Null texts are empty, shorter ones stay whole, repeated documents remove each
    other, other columns are ignored.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.iloc[low:low + 256]
                found = [cells(text.encode("utf-8", "surrogatepass"), length) for text in part["text"]]
                yield stacked(found, "first last core hull a b", list(zip(part["a"], part["b"])))

    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("a"), F.hash(text).alias("b"))
    found = texts.where(F.octet_length("text") >= length).mapInPandas(
        parse, "first int, last int, core bigint, hull bigint, a bigint, b int")
    same_core, order = Window.partitionBy("core"), Window.partitionBy("core").orderBy("hull")
    before, after = F.lag("hull").over(order), F.lead("hull").over(order)
    sorted_cells = (found.withColumn("before", before).withColumn("after", after)
                    .where("before IS NOT NULL OR after IS NOT NULL")
                    .withColumn("whole", F.coalesce(F.col("before") == F.col("hull"), F.lit(False))
                                | F.coalesce(F.col("after") == F.col("hull"), F.lit(False)))
                    .withColumn("mixed", F.min("hull").over(same_core) != F.max("hull").over(same_core))
                    # one of several equal hulls is enough to compare others with
                    .withColumn("compare", F.col("mixed") & (F.col("before").isNull() | (F.col("before") != F.col("hull"))))
                    .select("a", "b", F.struct("first", "last", "whole", "compare").alias("cell")))
    marked = (sorted_cells.groupBy("a", "b").agg(F.collect_set("cell").alias("cells"))).checkpoint()

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, out, rows, size = "string start asked a b", [], [], 0
        for batch in batches:
            for text, a, b, own in zip(batch["text"], batch["a"], batch["b"], batch["cells"]):
                hashes = RangeHashes(text.encode("utf-8", "surrogatepass"))
                start = np.concatenate([np.arange(c["first"], c["last"] + 1) for c in own])
                asked = np.repeat([not c["whole"] for c in own], [c["last"] - c["first"] + 1 for c in own])
                out.append((hashes.of(start, start + length).view(np.int64), start, asked))
                size += len(start)
                rows.append((a, b))
                if size > 500_000:
                    yield stacked(out, names, rows)
                    out, rows, size = [], [], 0
        if out:
            yield stacked(out, names, rows)

    contested = (marked.select("a", "b", F.filter("cells", lambda c: c["compare"]).alias("cells")).where("size(cells) > 0"))
    # strings() is given doc_id only so that both joins take the same columns of texts: then Spark shuffles the texts once
    once = texts.join(contested, ["a", "b"]).dropDuplicates(["a", "b"])
    equal = Window.partitionBy("string").orderBy("a", "b", "start")
    single = (once.mapInPandas(strings, "string bigint, a bigint, b int, start int, asked boolean")
              .withColumn("again", F.lag("a").over(equal).isNotNull() | F.lead("a").over(equal).isNotNull())
              .where("again AND asked").groupBy("a", "b").agg(F.collect_set("start").alias("starts")))
    covers = (marked.select("a", "b", F.filter("cells", lambda c: c["whole"]).alias("cells"))
              .join(single, ["a", "b"], "left"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, own, starts in zip(batch["text"], batch["cells"], batch["starts"]):
                data = text.encode("utf-8", "surrogatepass")
                edge = np.zeros(len(data) + 1, np.int64)
                for c in own if own is not None else ():
                    edge[c["first"]] += 1
                    edge[c["last"] + length] -= 1
                if starts is not None and len(starts):
                    edge[starts] += 1
                    edge[np.asarray(starts) + length] -= 1
                gone = np.cumsum(edge)[:-1] > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            result = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), result], axis=1)

    rows = texts.join(covers, ["a", "b"], "left").drop("a", "b")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(
        cut, f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
