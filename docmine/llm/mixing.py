"""Mixing sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies, the source's target
divided by its size. The documents of a source stand in one line, a random offset is
added to the running sum of expected copies, and a document is taken once for every whole
number that the sum crosses at it. So each source comes within a few documents of its
target, and no document is taken more often than its expected copies, rounded up.

The line is ordered by size class, then by a hash of the document: long and short
documents are drawn in their true proportions. Ranks come from counts of small cells (source,
size class, hash bin), so no task ever holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmine.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
BINS = 256


def count_words(text: Column) -> Column:
    """Words parted by ASCII white space; 0 for null."""
    squeezed = F.regexp_replace(text, WORD, "w")
    return F.coalesce(F.length(squeezed) - F.length(F.translate(squeezed, "w", "")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), max_copies: float = 3) -> DataFrame:
    """``source, source_size, target`` for rows of ``source, source_size``, one per source.

    Sources take the weights of ``cycle`` in turn, by code point with null last. Together
    the targets make up the total size. None exceeds ``max_copies`` times its source; what
    such a source can't take is shared among the others by weight. That water level is
    found directly: sources fill up in the order of size over weight, and the level
    is the first at which the next source still has room.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    full_first = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    so_far = full_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in cycle]),
                          ((F.row_number().over(by_name) - 1) % len(cycle) + 1).cast("int"))
    room = F.col("source_size") * F.lit(float(max_copies))
    filled = (sizes.withColumn("weight", weight).withColumn("room", room)
              .withColumn("fills_at", F.col("room") / F.col("weight"))
              .withColumn("left", F.sum("source_size").over(everything) - F.sum("room").over(so_far) + F.col("room"))
              .withColumn("open", F.sum("weight").over(everything) - F.sum("weight").over(so_far) + F.col("weight"))
              .withColumn("level", F.col("left") / F.col("open")))
    level = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "source", "level"))).over(everything)
    return (filled.withColumn("final", level["level"])
            .select("source", "source_size", F.least("room", F.col("weight") * F.col("final")).alias("target")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                cycle: tuple[float, ...] = (5, 2, 1), max_copies: float = 3, seed: int = 7,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, copies, taken``.

    ``size`` counts words, ``copies`` says how often the mix takes the document, and
    ``taken`` is their product. The same rows give the same mix, whatever their partitions.
    Null texts have size 0; null sources form one source of their own; repeated rows are
    documents of their own, which may swap their copies among themselves. Columns named in ``carry``
    follow in the result, others of ``docs`` are ignored. An empty table gives an empty mix.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                       count_words(F.col(text_col)).alias("size"), *carry).checkpoint()  # the texts are read once
    rows = (rows.withColumn("size_class", F.when(F.col("size") > 0, F.floor(F.log2("size") * 4)).otherwise(-1))
            .withColumn("bin", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BINS))))
    cell = ["source_key", "size_class", "bin"]
    rows = rows.withColumn("source_key", F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")))

    cells = rows.groupBy("source", *cell).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"))
    classes = cells.groupBy("source", "source_key", "size_class").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    targets = source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")), cycle, max_copies)
    targets = targets.withColumn("source_key", F.coalesce(F.concat(F.lit("s"), "source"), F.lit(""))).drop("source")
    before = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    class_start = classes.select("source_key", "size_class", F.coalesce(
        F.sum("n").over(before("source_key", "size_class")), F.lit(0)).alias("class_start"))
    starts = (cells.select(*cell, F.coalesce(F.sum("n").over(before(*cell)), F.lit(0)).alias("cell_start"))
              .join(class_start, ["source_key", "size_class"]).join(targets, "source_key")
              .select(*cell, "source_size", "target", (F.col("class_start") + F.col("cell_start")).alias("start")))

    in_cell = Window.partitionBy(*cell).orderBy(F.xxhash64("doc_id", "size", F.lit(seed)), "doc_id", "size")
    rank = F.col("start") + F.row_number().over(in_cell)
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    crossed = F.floor(offset + F.col("rank") * each) - F.floor(offset + (F.col("rank") - 1) * each)
    return (rows.join(starts, cell).withColumn("rank", rank)
            .withColumn("copies", F.least(crossed, F.floor(F.lit(max_copies))).cast("bigint"))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken"), *carry))
