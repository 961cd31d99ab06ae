"""Near duplicates by HyperMinHash: small registers find candidates, whole shingle sets confirm them.

The hashes of a set fall into buckets, and each bucket keeps the leading zeros and the next bits of its smallest hash. Bands
of registers are the keys under which similar sets meet; the share of equal registers, less those equal by chance,
estimates a similarity before anything larger is moved.

Sets that meet are not compared all against all. In every band the most central set leads, and the others are
compared with it, which already joins most groups. Where a band still holds several components, only sets of different ones
that look similar enough are compared, each against whole blocks of a component. Equal sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_hexdigest

from docmine.operators.graph import connected_components
from docmine.session import ensure_checkpoint_dir, fresh_path

REGISTERS = 256
MANTISSA = 10
ROWS, BANDS = 6, 40
BY_CHANCE = 2 ** -MANTISSA / 3  # how often the registers of different hashes are equal
DEVIATIONS = 4  # by which an estimate may fall short of the threshold
BLOCK_SHINGLES = 200_000
BLOCK_SETS = 2048


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of the ``n``-word shingles of a text, with A to Z in lower case.

    Words are parted by ASCII white space. A shorter text is one shingle by itself; null and blank texts have none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = max(len(words) - n + 1, 1)
    h = np.full(size, min(len(words), n), np.uint64)
    for k in range(min(n, len(words))):
        h = (h ^ codes[k:k + size]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(h ^ (h >> np.uint64(32)))


_random = np.random.default_rng(17)
DONORS = np.array([[k, *_random.permutation(np.delete(np.arange(REGISTERS), k))] for k in range(REGISTERS)])
BOUNDS = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(56)


def registers(hashes: np.ndarray) -> np.ndarray:
    """Leading zeros and next bits of the smallest hash in each bucket.

    The first byte of a hash names its bucket. An empty bucket takes the register of the first filled one in an order of its own, so
    that small sets agree in as many registers as their similarity says.
    """
    at = np.searchsorted(hashes, BOUNDS)
    least = hashes[np.minimum(at, len(hashes) - 1)]
    filled = (at < len(hashes)) & (least >> np.uint64(56) == np.arange(REGISTERS, dtype=np.uint64))
    rest = (least << np.uint64(8)) | np.uint64(1 << 7)
    mantissa, power = np.frexp(rest.astype(np.float64))  # 0.5 <= mantissa < 1
    found = ((64 - power) << MANTISSA) | ((mantissa * 2 - 1) * (1 << MANTISSA)).astype(np.int64)
    donor = np.arange(REGISTERS)
    if not filled.all():
        empty = np.flatnonzero(~filled)
        donor[empty] = DONORS[empty, filled[DONORS[empty]].argmax(axis=1)]
    return found.astype(np.uint16)[donor]


WEIGHTS = np.random.default_rng(5).integers(0, 1 << 63, (BANDS, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


def band_keys(found: np.ndarray) -> np.ndarray:
    """A key for the registers of each band."""
    parts = found[:BANDS * ROWS].reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)
    h = (parts * WEIGHTS).sum(axis=1, dtype=np.uint64)
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (h ^ (h >> np.uint64(29))).view(np.int64)


def estimate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Similarity of sets by their registers, which lie in the last dimension."""
    return ((left == right).mean(axis=-1) - BY_CHANCE) / (1 - BY_CHANCE)


def least_estimate(similarity: float, size: np.ndarray) -> np.ndarray:
    """What the estimate of sets at the threshold reaches but for rare cases; small sets have fewer registers of their own."""
    return similarity - DEVIATIONS * np.sqrt(similarity * (1 - similarity) / np.minimum(size, REGISTERS))


def _unpacked(column: pd.Series, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in column]


def confirm(hosts: pd.DataFrame, guests: pd.DataFrame, percent: int) -> pd.DataFrame:
    """``src, dst``: each guest that is similar enough to a host, with one such host."""
    sets = _unpacked(hosts["shingles"], np.uint64)
    sizes = np.array(list(map(len, sets)))
    owner = np.repeat(np.arange(len(sets)), sizes)
    every = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    names, found = hosts["set"].to_numpy(), []
    for name, own in zip(guests["set"], _unpacked(guests["shingles"], np.uint64)):
        low, high = np.searchsorted(every, own), np.searchsorted(every, own, side="right")
        count = high - low
        at = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
        both = np.bincount(owner[at], minlength=len(sets))
        linked = np.flatnonzero((100 * both >= percent * (sizes + len(own) - both)) & (names != name))
        if len(linked):
            found.append((name, names[linked[0]]))
    return pd.DataFrame(found, columns=["src", "dst"])


def _links(visits: DataFrame, hosts: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Links between the sets that visit a home and the sets at home there, in blocks of bounded size."""
    guests = visits.join(shingles, "set")
    parts = guests.groupBy("home").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("parts"))
    guests = guests.join(parts, "home").withColumn("part", F.pmod(F.hash("set"), F.col("parts")))
    copies = hosts.join(parts, "home").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    columns = ["home", "part", "set", "shingles"]
    return (copies.join(shingles, "set").select(columns).groupBy("home", "part")
            .cogroup(guests.select(columns).groupBy("home", "part"))
            .applyInPandas(lambda a, b: confirm(a, b, percent), "src bigint, dst bigint"))


def _written(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _sketches(docs: DataFrame, id_col: str, text_col: str, n: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id, n_shingles, set_key`` of every document, and each distinct set once, with a number, its registers and bands."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, n) for text in batch["text"]]
            found = [registers(s) if len(s) else None for s in sets]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "text_key": batch["text_key"], "n_shingles": list(map(len, sets)),
                "set_key": [xxh3_128_hexdigest(s.tobytes()) if len(s) else None for s in sets],
                "registers": [None if r is None else r.tobytes() for r in found],
                "bands": [None if r is None else band_keys(r) for r in found]})

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.md5(text_col).alias("text_key"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    rows = _written(texts.mapInPandas(sketch, f"doc_id {id_type}, text_key string, n_shingles bigint, set_key string, "
                                              "registers binary, bands array<bigint>"), "register_rows")
    first = F.min_by(F.struct("text_key", "registers", "bands"), "text_key")
    sets = (rows.where("set_key IS NOT NULL").groupBy("set_key")
            .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"), first.alias("sketch"))
            .select("set_key", "first_id", "size", "sketch.*").withColumn("set", F.monotonically_increasing_id()))
    return rows.select("doc_id", "n_shingles", "set_key"), _written(sets, "register_sets")


def _look_alike(similarity: float):
    """For each set of side 0 in a block, the homes of other components on side 1 that hold a set like it."""
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        found = np.array(_unpacked(block["registers"], np.uint16))
        own, other = np.flatnonzero(block["side"] == 0), np.flatnonzero(block["side"] == 1)
        sets, homes, components, sizes = (block[c].to_numpy() for c in ("set", "home", "component", "size"))
        visits = set()
        for k in own:
            alike = estimate(found[other], found[k]) >= least_estimate(similarity, np.minimum(sizes[other], sizes[k]))
            visits.update((sets[k], home) for home in homes[other[alike & (components[other] != components[k])]])
        return pd.DataFrame(list(visits), columns=["set", "home"])
    return compare


def register_join(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 2, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents whose distinct ``n``-word shingles are at least ``percent`` % alike are linked; ``component_id`` is the smallest
    id that links lead to, and only that document is kept. Null and blank texts are linked to nothing. Repeated rows are documents
    of their own, other columns are ignored. A document without an id takes its component from those with one, and is never kept
    unless it has none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    similarity = percent / 100
    rows, sets = _sketches(docs, id_col, text_col, n)

    met = sets.select("set", F.explode("bands").alias("band"))
    crowds = met.groupBy("band").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
    met = _written(met.join(crowds, "band"), "register_bands")
    central = met.groupBy("set").agg(F.sum("crowd").alias("centre"))
    leaders = (met.join(central, "set").groupBy("band").agg(F.max(F.struct("centre", "set"))["set"].alias("leader"))).checkpoint()

    keys = sets.join(central.select("set"), "set", "left_semi").select("set", "size", "text_key")
    texts = docs.select(F.md5(text_col).alias("text_key"), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shingle_set(text, n).tobytes() for text in batch])

    once = texts.join(keys, "text_key").dropDuplicates(["set"])
    shingles = _written(once.select("set", "size", F.pandas_udf(cut, "binary")("text").alias("shingles")), "register_shingles")

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series, size: pd.Series) -> pd.Series:
        left, right = (np.array(_unpacked(x, np.uint16)).reshape(len(x), -1) for x in (a, b))
        return pd.Series(estimate(left, right) >= least_estimate(similarity, size.to_numpy()))

    sketched = sets.select("set", "registers", "size")
    led = (met.join(leaders, "band").where("set != leader").select("set", "leader").distinct()
           .join(sketched, "set").join(sketched.toDF("leader", "leading", "leading_size"), "leader")
           .where(alike("registers", "leading", F.least("size", "leading_size"))).select("set", F.col("leader").alias("home")))
    hosts = leaders.select(F.col("leader").alias("home"), F.col("leader").alias("set")).distinct()
    links = _links(led, hosts, shingles, percent).checkpoint()
    joined = connected_components(links, central.select(F.col("set").alias("node"))).withColumnRenamed("node", "set")

    # bands that still hold several components
    sizes = joined.join(sketched.select("set", "size"), "set")
    blocks = sizes.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    homes = (sizes.join(blocks, "component")
             .withColumn("home", F.xxhash64("component", F.pmod(F.hash("set"), F.col("blocks")))).drop("blocks").checkpoint())
    placed = met.select("band", "set").join(homes.select("set", "component", "home", "size"), "set")
    of_leader = leaders.join(joined.select(F.col("set").alias("leader"), F.col("component").alias("main")), "leader")
    placed = placed.join(of_leader.select("band", "main"), "band").withColumn("outside", F.col("component") != F.col("main"))
    mixed = placed.groupBy("band").agg(F.count(F.lit(1)).alias("all"), F.sum(F.col("outside").cast("int")).alias("out")).where("out > 0")
    slot = lambda count: F.pmod(F.hash("set"), F.ceil(F.col(count) / BLOCK_SETS).cast("int"))
    spread = lambda count: F.explode(F.sequence(F.lit(0), F.ceil(F.col(count) / BLOCK_SETS).cast("int") - 1))
    open_rows = placed.join(mixed, "band")
    sides = (open_rows.where("outside").withColumn("i", slot("out")).withColumn("j", spread("all")).withColumn("side", F.lit(0))
             .unionByName(open_rows.withColumn("j", slot("all")).withColumn("i", spread("out")).withColumn("side", F.lit(1))))
    visits = (sides.select("band", "i", "j", "side", "set", "home", "component", "size").join(sketched.select("set", "registers"), "set")
              .groupBy("band", "i", "j").applyInPandas(_look_alike(similarity), "set bigint, home bigint").distinct())
    more = _links(visits, homes.select("home", "set"), shingles, percent)
    component = joined.select(F.col("set").alias("src"), F.col("component").alias("a"))
    bridges = (more.join(component, "src").join(component.toDF("dst", "b"), "dst")
               .select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct().checkpoint())
    if not bridges.isEmpty():
        wider = connected_components(bridges).toDF("component", "wider")
        joined = joined.join(wider, "component", "left").select("set", F.coalesce("wider", "component").alias("component"))

    known = sets.select("set", "set_key", "first_id").join(joined, "set", "left").withColumn("component", F.coalesce("component", "set"))
    firsts = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_set = known.join(firsts, "component").select("set_key", "component_id")
    found = rows.join(of_set, "set_key", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
