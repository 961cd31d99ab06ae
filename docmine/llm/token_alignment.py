"""Align the tokens of two tokenizers: which tokens of one stand for which tokens of the other.

Both tokenizers read the whole text. Byte offsets where tokens of both end part a text into groups, and every
pair of tokens within a group is a link. To find the groups fast, texts are first cut at anchors: shared ends
before a token that starts with a space in both. Most windows between anchors are single words that come
again and again, so their alignment is looked up by the ids of their tokens. Slices of many texts are handled together.

The second half of the job is Spark's: it counts in how many documents each pair of ids is linked, and tells each document
how common its links are. Frequent pairs, a bounded number, are sent to all tasks; all others are joined.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmine.session import ensure_checkpoint_dir, fresh_path

BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# The split pattern that belongs to the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 300_000  # windows or groups per task, beyond which it starts afresh
SLICE = 200  # texts aligned together
FREQUENT = 500_000  # pairs sent to all tasks at most


def _byte_level(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Byte strings of a byte-level vocabulary, which writes bytes without a visible character as later code points."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    return {bytes(byte_of[c] for c in word): number for word, number in vocabulary.items()}


class ByteTokenizer:
    """A byte-level BPE from its JSON file. Strings of special tokens are plain text.

    Texts are encoded by the rank of merged byte strings, which gives the same tokens as the file's list of merges as
    long as ids follow that list; other files are refused.
    """

    def __init__(self, path: str):
        from tiktoken import Encoding

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        special = {token["id"] for token in stored["added_tokens"]}
        vocabulary = stored["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        order = [vocabulary["".join(merge)] for merge in merges]
        if order != sorted(order):
            raise ValueError("token ids don't follow the order of the merges")
        ranks = _byte_level({word: number for word, number in vocabulary.items() if number not in special})
        self.model = Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for word, number in ranks.items():
            self.bytes[number] = word

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.model.encode_ordinary(" " + text) for text in texts]


class PieceTokenizer:
    """A sentencepiece model, which adds the leading space itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        numbers = range(self.model.get_piece_size())
        self.bytes = [bytes([int(self.model.id_to_piece(n)[3:5], 16)]) if self.model.is_byte(n) else
                      self.model.id_to_piece(n).replace("▁", " ").encode() for n in numbers]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of some runs, one run after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _run_keys(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit key for each run of ids; a run reaches to the start of the next."""
    sizes = np.diff(starts, append=len(ids))
    place = np.arange(len(ids)) - np.repeat(starts, sizes)
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + place.astype(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), starts)


class Runs:
    """Lists of numbers that grow in number, stored end to end."""

    def __init__(self) -> None:
        self.values, self.starts = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def add(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.values = np.concatenate([self.values, values])

    def places(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the values of the numbered lists lie, and the lists' sizes."""
        sizes = self.starts[numbers + 1] - self.starts[numbers]
        return _places(self.starts[numbers], sizes), sizes


class Windows:
    """Alignments of token windows, remembered by a 64-bit key of the ids in them.

    A window is a list of groups. Each group is kept once, as text and as links: pairs (one number for both ids) with how
    often each occurs.
    """

    def __init__(self, first: list[bytes], second: list[bytes]):
        self.lengths = [np.array(list(map(len, words)), np.int64) for words in (first, second)]
        self.spaced = [np.array([x[:1] == b" " for x in words]) for words in (first, second)]
        self.width = len(second)
        self.clear()

    def clear(self) -> None:
        self.known: dict[int, int] = {}
        self.number: dict[int, int] = {}
        self.groups, self.pairs, self.times = Runs(), Runs(), Runs()
        self.told: list[str] = []

    @staticmethod
    def _numbered(table: dict[int, int], ids: list[np.ndarray], starts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The number of each stretch of both tokenizers' ids, and which stretches are the first of a new number."""
        keys = _run_keys(ids[0], starts[0]) * np.uint64(0x94D049BB133111EB) + _run_keys(ids[1], starts[1])
        distinct, first, back = np.unique(keys, return_index=True, return_inverse=True)
        distinct, before = distinct.tolist(), len(table)
        numbers = np.array([table.setdefault(key, len(table)) for key in distinct], np.int64)
        return numbers[back], first[numbers >= before]

    def _add_groups(self, ids: list[np.ndarray], starts: list[np.ndarray], new: np.ndarray) -> None:
        pairs, times, sizes = [], [], []
        ends = [np.append(s[1:], len(x)) for x, s in zip(ids, starts)]
        a, b = (x.tolist() for x in ids)
        for i, next_i, j, next_j in zip(*(x[new].tolist() for x in (starts[0], ends[0], starts[1], ends[1]))):
            left, right = a[i:next_i], b[j:next_j]
            self.told.append(f"{','.join(map(str, left))}|{','.join(map(str, right))}")
            if len(left) == len(right) == 1:
                own = {left[0] * self.width + right[0]: 1}
            else:  # equal ids are one pair that is linked several times
                others = Counter(right).items()
                own = {x * self.width + y: n * m for x, n in Counter(left).items() for y, m in others}
            pairs += own
            times += own.values()
            sizes.append(len(own))
        self.pairs.add(np.array(pairs, np.int64), np.array(sizes, np.int64))
        self.times.add(np.array(times, np.int64), np.array(sizes, np.int64))

    def _align(self, ids: list[np.ndarray], starts: list[np.ndarray], new: np.ndarray) -> None:
        """Align new windows: each is parted into groups wherever tokens of both end."""
        sizes = [np.diff(s, append=len(x))[new] for x, s in zip(ids, starts)]
        ids = [x[_places(s[new], size)] for x, s, size in zip(ids, starts, sizes)]
        begins = [np.cumsum(length[x]) - length[x] for length, x in zip(self.lengths, ids)]
        groups = list(np.intersect1d(*begins, assume_unique=True, return_indices=True)[1:])
        numbers, first = self._numbered(self.number, ids, groups)
        self._add_groups(ids, groups, first)
        inside = np.searchsorted(groups[0], np.cumsum(sizes[0]))  # groups up to the end of each window
        self.groups.add(numbers, np.diff(inside, prepend=0))

    def of(self, firsts: list[list[int]], seconds: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """The groups of all texts in turn, given their tokens, and how many each text has.

        Both tokenizers give back the same bytes for each text, and texts start with a space.
        """
        ids = [np.fromiter(chain.from_iterable(x), np.int64) for x in (firsts, seconds)]
        if not len(ids[0]):
            return np.zeros(0, np.int64), np.zeros(len(firsts), np.int64)
        marked = [np.flatnonzero(spaced[x]) for spaced, x in zip(self.spaced, ids)]
        begins = [(np.cumsum(length[x]) - length[x])[at] for length, x, at in zip(self.lengths, ids, marked)]
        # the tokens before a start end there, so a start that both have is a shared end
        shared = np.intersect1d(*begins, assume_unique=True, return_indices=True)[1:]
        starts = [at[x] for at, x in zip(marked, shared)]
        windows, new = self._numbered(self.known, ids, starts)
        if len(new):
            self._align(ids, starts, new)
        at, sizes = self.groups.places(windows)
        per_window = np.concatenate([[0], np.cumsum(sizes)])
        upto = per_window[np.searchsorted(starts[0], np.cumsum(list(map(len, firsts))))]
        return self.groups.values[at], np.diff(upto, prepend=0)

    def links(self, groups: np.ndarray, per_text: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The distinct pairs of each text, given its groups, and how often each occurs."""
        at, sizes = self.pairs.places(groups)
        text = np.repeat(np.repeat(np.arange(len(per_text)), per_text), sizes)
        key = text << 40 | self.pairs.values[at]
        order = np.argsort(key)
        key, often = key[order], self.times.values[at][order]
        new = np.flatnonzero(np.diff(key, prepend=-1))
        total = np.add.reduceat(often, new) if len(new) else often
        cut = np.searchsorted(key[new], np.arange(1, len(per_text)) << 40)
        return np.split(key[new] & (1 << 40) - 1, cut), np.split(total, cut)


@lru_cache(maxsize=2)
def _loaded(first: str, second: str) -> tuple[ByteTokenizer, PieceTokenizer, Windows]:
    a, b = ByteTokenizer(first), PieceTokenizer(second)
    return a, b, Windows(a.bytes, b.bytes)


def align_texts(texts: list[str | None], first: str, second: str) -> pd.DataFrame:
    """Tokens, groups and links of each text; ``pairs`` lists its distinct links, ``times`` how often each occurs."""
    a, b, windows = _loaded(first, second)
    if len(windows.told) > REMEMBERED or len(windows.known) > REMEMBERED:
        windows.clear()
    texts = [text or "" for text in texts]
    of_a, of_b = a.bytes.__getitem__, b.bytes.__getitem__
    tokens = []
    for text, x, y in zip(texts, a.encode(texts), b.encode(texts)):
        whole = b" " + text.encode("utf-8", "surrogatepass")
        same = text and b"".join(map(of_a, x)) == whole and b"".join(map(of_b, y)) == whole
        tokens.append((x, y) if same else ([], []))
    firsts, seconds = map(list, zip(*tokens))
    groups, sizes = windows.of(firsts, seconds)
    told = list(map(windows.told.__getitem__, groups.tolist()))
    ends = np.cumsum(sizes).tolist()
    digests = [hashlib.sha256(";".join(told[end - size:end]).encode()).hexdigest() if size else ""
               for end, size in zip(ends, sizes.tolist())]
    result = pd.DataFrame({"n_a": list(map(len, firsts)), "n_b": list(map(len, seconds)), "n_groups": sizes,
                           "groups_sha256": digests})
    result["pairs"], result["times"] = windows.links(groups, sizes)
    return result


def count_links(links: DataFrame, width: int) -> DataFrame:
    """``pair, n, best``: in how many texts each pair is linked, and whether no pair of its first id is in more."""
    counts = links.groupBy("pair").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    first = F.floor(F.col("pair") / width)
    highest = counts.groupBy(first.alias("first")).agg(F.max("n").alias("highest"))
    return (counts.withColumn("first", first).join(highest, "first")
            .select("pair", "n", (F.col("n") == F.col("highest")).cast("int").alias("best")).checkpoint())


def align_tokenizers(docs: DataFrame, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                     frequent: int = FREQUENT) -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    ``folder`` holds the tokenizers' files and defaults to ``TOKENIZER_DIR``. Texts are read with a space before them.
    ``count_sum`` adds up, over all links, in how many documents their pair is linked; ``n_best`` counts the links whose
    pair is the commonest of its first id. Null and empty texts, and those that a tokenizer can't give back byte by byte, have no tokens: zeros
    and an empty digest. Repeated rows are documents of their own, other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = (folder or os.environ["TOKENIZER_DIR"]).rstrip("/")
    files = f"{folder}/{BYTE_BPE}", f"{folder}/{PIECE_BPE}"
    width = len(PieceTokenizer(files[1]).bytes)

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), SLICE):
                part = batch.iloc[low:low + SLICE].reset_index(drop=True)
                yield pd.concat([part[["doc_id"]], align_texts(part["text"].tolist(), *files)], axis=1)

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    path = fresh_path(spark, "token_links")
    (texts.mapInPandas(align, f"doc_id {id_type}, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, "
                              "pairs array<bigint>, times array<bigint>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    rows = spark.read.parquet(path)

    counts = count_links(rows.select(F.explode("pairs").alias("pair")), width)
    # pairs in at least 2^k texts, for the smallest k that keeps them few enough to be sent to every task
    power = F.floor(F.log2("n")).cast("int")
    below, few = 64, 0
    for k, size in sorted(counts.groupBy(power.alias("k")).count().collect(), reverse=True):
        few += size
        if few > frequent:
            break
        below = k
    links = rows.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    common = F.broadcast(counts.where(power >= below))
    counted = links.join(common, "pair")
    if few > frequent:
        counted = counted.unionByName(links.join(common, "pair", "left_anti").join(counts.where(power < below), "pair"))
    sums = counted.groupBy("row").agg(F.sum("times").alias("n_links"), F.sum(F.col("times") * F.col("best")).alias("n_best"),
                                      F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return rows.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *map(zero, ("n_links", "n_best", "count_sum")), "groups_sha256")
