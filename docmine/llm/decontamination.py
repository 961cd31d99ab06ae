"""Find benchmark items inside documents, copied whole or with small changes.

Documents are cut into windows as long as an item. Windows and items get a 64-bit SimHash of
their words; two fingerprints within ``RADIUS`` bits agree in one of four 16-bit blocks up to
four bits, and meet there since either side is looked up with up to two bits flipped. So the index
loses no pair within the radius. Each pair it yields is then compared exactly: shared over all shingles of
five words, counting repeats.

A window can only reach the similarity if enough of its shingles occur in items of its
length, so only such windows are fingerprinted. A window that would run past the end of the text
is moved back to end there, and a text shorter than the item is a window as a whole. Words are compared
in lower case without punctuation. Items of fewer than five words have no
shingle and are found where their words stand in a row.

Everything is a Spark expression. Equal texts and equal windows are handled once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmine.session import ensure_checkpoint_dir

WORDS = 5
SIMILARITY = 0.8
RADIUS = 19
BLOCKS, BLOCK_BITS = 4, 16
BROADCAST_ROWS = 1_000_000  # of 12 bytes each


def _word_hashes(text: Column) -> Column:
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    return F.transform(words, lambda w: F.xxhash64(w))


def _shingle_at(hashes: Column, at: Column) -> Column:
    return F.xxhash64(*[F.element_at(hashes, at + k) for k in range(WORDS)])


def _shingles(hashes: Column) -> Column:
    """All shingles as a set: repeats of a shingle are told apart by their number."""
    plain = F.array_sort(F.transform(F.sequence(F.lit(1), F.size(hashes) - WORDS + 1), lambda i: _shingle_at(hashes, i)))
    bound = F.transform(F.array(plain), lambda s: F.transform(s, lambda x, i: F.xxhash64(x, i - F.array_position(s, x))))
    return F.element_at(bound, 1)


def simhash(hashes: Column) -> Column:
    """64 bits, each set if most of the hashes have it set."""
    ones = lambda bit: F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), lambda out, bit: out.bitwiseOR(
        F.when(2 * ones(bit) > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
        .otherwise(F.lit(0).cast("bigint"))))


def _lookups(fingerprint: Column) -> Column:
    """The keys of a fingerprint: each block as it is and with one or two of its bits flipped."""
    flips = F.array(*[F.lit(x) for x in sorted({1 << a ^ 1 << b for a in range(BLOCK_BITS) for b in range(BLOCK_BITS)}
                                               | {1 << a for a in range(BLOCK_BITS)})])

    def keys(block: int) -> Column:
        bits = F.shiftrightunsigned(fingerprint, block * BLOCK_BITS).bitwiseAND((1 << BLOCK_BITS) - 1).cast("int")
        return F.transform(flips, lambda flip: F.struct(F.lit(block).alias("block"), bits.bitwiseXOR(flip).alias("bits")))

    return F.explode(F.concat(*[keys(b) for b in range(BLOCKS)]))


def _whole_phrases(hashed: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """Where the words of short items stand in a row: ``text_key, item_id, similarity, first_word, n_found``."""
    phrase = lambda at, n: F.xxhash64(F.slice("h", at, n), F.lit(n))
    starts = F.sequence(F.lit(1), F.size("h"))
    places = [F.transform(starts, lambda at: F.struct(at.alias("at"), phrase(at, n).alias("phrase"))) for n in lengths]
    return (hashed.where(F.size("h") > 0).select("text_key", F.inline(F.concat(*places)))
            .join(items.select("item_id", F.xxhash64("h", "n").alias("phrase")), "phrase")
            .groupBy("text_key", "item_id")
            .agg(F.lit(1.0).alias("similarity"), (F.min("at") - 1).alias("first_word"), F.count(F.lit(1)).alias("n_found")))


def text_key(text: Column) -> Column:
    return F.md5(F.coalesce(text, F.lit("")))


def leaked_texts(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                 item_text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``text_key, item_id, similarity, first_word, n_found`` per distinct text and item in it."""
    ensure_checkpoint_dir(docs.sparkSession)
    every = (items.select(F.col(item_id_col).alias("item_id"), _word_hashes(F.col(item_text_col)).alias("h"))
             .withColumn("n", F.size("h")).where("n > 0"))
    own = every.where(F.col("n") >= WORDS)
    known = (own.select("n", "h", F.explode(F.sequence(F.lit(1), F.col("n") - WORDS + 1)).alias("at"))
             .select("n", _shingle_at(F.col("h"), F.col("at")).alias("shingle")).distinct().checkpoint())
    if known.count() <= BROADCAST_ROWS:
        known = F.broadcast(known)

    texts = docs.select(text_key(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text")).where("text != ''")
    hashed = texts.select("text_key", _word_hashes(F.col("text")).alias("h"))
    places = (hashed.where(F.size("h") >= WORDS)
              .select("text_key", "h", F.explode(F.sequence(F.lit(1), F.size("h") - WORDS + 1)).alias("at"))
              .select("text_key", "at", F.size("h").alias("size"), _shingle_at(F.col("h"), F.col("at")).alias("shingle")))
    # a window and an item share at least this many shingles if they are similar enough
    both = F.col("n") + F.least("n", "size") - 2 * (WORDS - 1)
    least = F.ceil(both * F.lit(similarity / (1 + similarity)) - 1e-9).cast("int")
    last = F.greatest(F.col("size") - F.col("n") + 1, F.lit(1))
    starts = (places.join(known, "shingle").groupBy("text_key", "n")
              .agg(F.array_sort(F.collect_set("at")).alias("at"), F.max("size").alias("size"))
              .select("text_key", "n", F.explode(F.array_distinct(F.transform(F.filter(
                  "at", lambda p, i: F.get(F.col("at"), i + least - 1) <= p + F.col("n") - WORDS),
                  lambda p: F.least(p, last)))).alias("start"))
              .groupBy("text_key").agg(F.collect_list(F.struct("n", "start")).alias("windows")))
    windows = (texts.join(starts, "text_key").select("text_key", _word_hashes(F.col("text")).alias("h"), "windows")
               .select("text_key", "h", F.explode("windows").alias("w"))
               .select("text_key", F.col("w.start").alias("start"), F.col("w.n").alias("n"),
                       F.slice("h", F.col("w.start"), F.col("w.n")).alias("h"))
               .distinct().checkpoint())

    marked = lambda df: df.withColumn("print", simhash(F.col("h"))).withColumn("shingles", _shingles(F.col("h")))
    left = marked(windows.select("n", "h").distinct()).checkpoint()
    right = marked(own).select("n", "item_id", F.col("print").alias("item_print"), F.col("shingles").alias("item_shingles")).checkpoint()
    # a window was cut for items of one length and meets only those
    keyed = lambda df, name: df.select("n", name).distinct().select("n", name, _lookups(F.col(name)).alias("key"))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    prints = (keyed(left, "print").join(keyed(right, "item_print"), ["n", "key"]).where(near)
              .select("n", "print", "item_print").distinct())
    shared = F.size(F.array_intersect("shingles", "item_shingles"))
    same = shared / (F.size("shingles") + F.size("item_shingles") - shared)
    pairs = (left.join(prints, ["n", "print"]).join(right, ["n", "item_print"]).withColumn("similarity", same)
             .where(F.col("similarity") >= similarity).select("n", "h", "item_id", "similarity"))
    found = (windows.join(pairs, ["n", "h"]).groupBy("text_key", "item_id")
             .agg(F.max("similarity").alias("similarity"), (F.min("start") - 1).alias("first_word"),
                  F.count(F.lit(1)).alias("n_found")))
    short = every.where(F.col("n") < WORDS)
    lengths = [row["n"] for row in short.select("n").distinct().collect()]  # one to four words
    if lengths:
        found = found.unionByName(_whole_phrases(hashed.dropDuplicates(["text_key"]), short, lengths))
    return found


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per document and item found in it: ``doc_id, item_id, similarity, first_word, n_found``.

    Documents without an item have no row. Null and empty texts match nothing, nor do items without a word;
    items repeated under other ids are handled by themselves. Repeated documents each have
    their rows. Other columns are ignored.
    """
    keys = docs.select(F.col(id_col).alias("doc_id"), text_key(F.col(text_col)).alias("text_key"))
    return keys.join(leaked_texts(docs, items, text_col, **options), "text_key").drop("text_key")


def without_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents that hold no item, with their columns."""
    leaked = leaked_texts(docs, items, text_col, **options).select(F.col("text_key").alias("leaked_key")).distinct()
    return docs.join(leaked, text_key(docs[text_col]) == leaked["leaked_key"], "left_anti")
