"""Score documents by masked pseudo-likelihood.

A small network predicts every word from the two words on each side of it; the logarithms of these
conditional probabilities, summed over a document, are its score. Words fall into classes:
frequent words have their own, rarer ones share classes by hash. The network gives the class,
and the word's share of its class, counted over the whole corpus, gives the word.

Words are 64-bit hashes, and their counts are a Spark table that grows with the corpus. The counts of up
to ``HEAD`` frequent words go to every task; the few places that hold another word are joined to the table.

Counting and training read all documents on the executors. Each task trains a copy of the
network on its documents, in numpy, and the copies are averaged by the number of words they saw.
Only tables of fixed size reach the driver: the counts of frequent words, and the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmine.session import ensure_checkpoint_dir

HEAD = 1 << 17
CLASSES, OWN_CLASS = 128, 96  # the last class stands for text edges
EDGE = CLASSES - 1
OFFSETS = (-2, -1, 1, 2)
HIDDEN = 16
BATCH = 2048
ONES = np.ones(CLASSES, np.float32)


def word_hashes(text: Column) -> Column:
    """The words of a text in lower case, parted by ASCII white space."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


@dataclass
class Vocabulary:
    """Frequent words in the order of their hashes, with class and logarithm of the count; the logarithm of
    the words in each class."""

    words: np.ndarray
    classes: np.ndarray
    log_count: np.ndarray
    log_total: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        """From all rows of ``word, n``."""
        shared = EDGE - OWN_CLASS
        level = F.floor(F.log2("n") * 8)
        sizes = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
        fits = [r["level"] for r, n in zip(sizes, np.cumsum([r["count"] for r in sizes])) if n <= HEAD]
        head = counts.where(level >= (fits[-1] if fits else 1 << 30)).toPandas().sort_values("word")
        words, n = head["word"].to_numpy(np.int64), head["n"].to_numpy(np.float64)
        classes = (OWN_CLASS + words % shared).astype(np.uint8)
        total = np.zeros(CLASSES)
        for row in counts.groupBy(F.pmod("word", F.lit(shared)).alias("at")).agg(F.sum("n").alias("n")).collect():
            total[OWN_CLASS + row["at"]] = row["n"]
        frequent = np.argsort(-n, kind="stable")[:OWN_CLASS]
        np.subtract.at(total, classes[frequent], n[frequent])
        classes[frequent] = np.arange(len(frequent))
        total[:len(frequent)] = n[frequent]
        return cls(words, classes, np.log(n), np.log(np.maximum(total, 1)))

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each word: its class, its place among the frequent words, and whether it is one."""
        classes = (OWN_CLASS + words % (EDGE - OWN_CLASS)).astype(np.uint8)
        if not len(self.words):
            return classes, np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        return np.where(known, self.classes[at], classes), at, known


class Network:
    """Hidden layer from the classes around a word; softmax over the class of the word."""

    SHAPES = ((len(OFFSETS), CLASSES, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,))

    def __init__(self, weights: np.ndarray | None = None):
        sizes = [int(np.prod(s)) for s in self.SHAPES]
        if weights is None:
            weights = np.random.default_rng(5).normal(0, 0.1, sum(sizes))
        self.weights = weights.astype(np.float32)
        cuts = np.cumsum([0, *sizes])
        self.around, self.bias, self.out, self.prior = (
            self.weights[a:b].reshape(s) for a, b, s in zip(cuts, cuts[1:], self.SHAPES))

    def hidden(self, context: np.ndarray) -> np.ndarray:
        return np.tanh(sum(self.around[k][context[k]] for k in range(len(OFFSETS))) + self.bias)

    def log_probs(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Of each target class, given the classes at ``OFFSETS`` around it."""
        out = np.empty(len(target), np.float32)
        for low in range(0, len(target), BATCH):
            at = slice(low, low + BATCH)
            logits = self.hidden(context[:, at]) @ self.out
            logits += self.prior
            np.clip(logits, -80, 80, out=logits)
            own = logits[np.arange(len(logits)), target[at]]
            out[at] = own - np.log(np.exp(logits, out=logits) @ ONES)
        return out

    def gradient(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        hidden = self.hidden(context)
        p = hidden @ self.out
        p += self.prior
        np.clip(p, -80, 80, out=p)
        np.exp(p, out=p)
        p /= (p @ ONES * np.float32(len(p)))[:, None]
        p[np.arange(len(p)), target] -= np.float32(1 / len(p))
        inner = (p @ self.out.T) * (1 - hidden * hidden)
        around = np.zeros(self.SHAPES[0], np.float32)
        for k in range(len(OFFSETS)):
            order = np.argsort(context[k], kind="stable")
            seen, first = np.unique(context[k][order], return_index=True)
            around[k][seen] = np.add.reduceat(inner[order], first, axis=0)
        return np.concatenate([around.ravel(), inner.sum(axis=0), (hidden.T @ p).ravel(), p.sum(axis=0)])


class Trainer:
    """Adam steps on a network of its own."""

    def __init__(self, weights: np.ndarray, rate: float = 0.01):
        self.net, self.rate, self.steps, self.words = Network(weights.copy()), rate, 0, 0
        self.mean, self.square = np.zeros_like(self.net.weights), np.zeros_like(self.net.weights)

    def step(self, context: np.ndarray, target: np.ndarray) -> None:
        g = self.net.gradient(context, target)
        self.steps += 1
        self.words += len(target)
        self.mean += 0.1 * (g - self.mean)
        self.square += 0.01 * (g * g - self.square)
        size = np.sqrt(self.square / (1 - 0.99 ** self.steps)) + 1e-6
        self.net.weights -= self.rate * (self.mean / (1 - 0.9 ** self.steps)) / size


def windows(classes: np.ndarray) -> np.ndarray:
    """The classes at ``OFFSETS`` around every word; text edges count as words."""
    n = len(classes)
    padded = np.full(n + 4, EDGE, np.uint8)
    padded[2:n + 2] = classes
    return np.stack([padded[2 + k:2 + k + n] for k in OFFSETS])


def train(texts: DataFrame, counts: DataFrame, rounds: int = 1) -> tuple[Vocabulary, Network]:
    """Fit on all rows of ``words``, given their counts. An empty corpus leaves the network as it starts."""
    vocabulary, net = Vocabulary.of(counts), Network()
    for _ in range(rounds):
        shared = texts.sparkSession.sparkContext.broadcast((vocabulary, net.weights))

        def learn(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            vocabulary, weights = shared.value
            own, waiting, size = Trainer(weights), [], 0

            def take() -> None:
                context, target = (np.concatenate(x, axis=-1) for x in zip(*waiting))
                order = np.random.default_rng(own.steps).permutation(len(target))
                for part in np.array_split(order, max(1, len(order) // BATCH)):
                    own.step(context[:, part], target[part])

            for batch in batches:
                for words in batch["words"]:
                    target = vocabulary.find(words)[0]
                    waiting.append((windows(target), target))
                    size += len(target)
                    if size >= 16 * BATCH:
                        take()
                        waiting, size = [], 0
            if size:
                take()
            if own.words:
                yield pd.DataFrame({"at": np.arange(len(weights)), "words": own.words,
                                    "total": own.net.weights.astype(np.float64) * own.words})

        mean = (texts.mapInPandas(learn, "at bigint, words bigint, total double").groupBy("at")
                .agg((F.sum("total") / F.sum("words")).alias("weight")).toPandas())
        if len(mean):
            net = Network(mean.sort_values("at")["weight"].to_numpy())
    return vocabulary, net


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 1) -> DataFrame:
    """One row per document: ``doc_id, n_words, log_likelihood, mean_log_likelihood``.

    The model is trained on the same documents. Null and empty texts have no words and score 0.
    Repeated rows score alike; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), word_hashes(F.col(text_col)).alias("words"))
    counts = texts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    vocabulary, net = train(texts.select("words"), counts, rounds)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, net.weights))

    @F.pandas_udf("n_words bigint, score double, rare array<bigint>")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary, weights = shared.value
        own = Network(weights)
        for batch in batches:
            out = []
            for words in batch:
                target, at, known = vocabulary.find(words)
                total = own.log_probs(windows(target), target).sum(dtype=np.float64) - vocabulary.log_total[target].sum()
                out.append((len(words), float(total + vocabulary.log_count[at[known]].sum()), words[~known]))
            yield pd.DataFrame(out, columns=["n_words", "score", "rare"])

    scored = (texts.select("doc_id", scores("words").alias("s")).select("doc_id", "s.*")
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.sum(F.log("n")).alias("rare_score")))
    total = F.when(F.col("n_words") > 0, F.col("score") + F.coalesce("rare_score", F.lit(0.0))).otherwise(0.0)
    mean = F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")).otherwise(0.0)
    return (scored.join(rare, "row", "left").select("doc_id", "n_words", total.alias("log_likelihood"))
            .withColumn("mean_log_likelihood", mean))
