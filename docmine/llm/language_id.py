"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of four letters in a row. A key packs the 16 low bits of four
code points into one integer, so contexts and suffixes of an n-gram are shifts and masks of
its key, and every table is a sorted array searched by bisection. A text goes to the
language with the lowest cross-entropy per character. Thresholds learned on texts that the
models have not seen mark predictions whose cross-entropy is unusual for their language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
SAMPLE_TEXTS = 600  # labelled texts per language, about; a fifth of them calibrates
UNDETERMINED = "und"


def _letters() -> np.ndarray:
    """Per code point its lower-case letter in 16 bits, or a space for everything else.

    Letters that need more bits share one private code per 256 code points. No letter lies beyond the table's end.
    """
    codes = np.full(0x34000, 32, np.uint16)
    for c in range(len(codes)):
        if chr(c).isalpha():
            low = chr(c).lower()
            codes[c] = 0xE000 + (c >> 8) if c > 0xFFFF else ord(low) if len(low) == 1 else c
    return codes


LETTERS = _letters()


def keys_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The key of every character of all texts in turn, and the number of keys per text.

    Runs of anything but letters count as one space, and a text starts after a space. A
    text without a letter has no keys.
    """
    joined = "\x00".join(["", *(t.replace("\x00", " ") for t in texts), ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.flatnonzero(codes == 0)
    letters = LETTERS[np.minimum(codes, len(LETTERS) - 1)]
    space = letters == 32
    keep = ~space
    keep[1:] |= ~space[:-1]
    keep[ends] = False
    chars = letters[keep].astype(np.uint64)
    key = chars.copy()
    for k in range(1, ORDER):
        key[k:] |= chars[:-k] << np.uint64(16 * k)
    per_text = np.add.reduceat(keep, ends[:-1], dtype=np.int64) if len(texts) else np.zeros(0, np.int64)
    starts = np.cumsum(per_text) - per_text
    for k in range(ORDER - 1):  # the first characters have spaces before them, not the text before
        at = (starts + k)[per_text > k]
        seen = np.uint64((1 << 16 * (k + 1)) - 1)
        blank = np.uint64(sum(32 << 16 * j for j in range(k + 1, ORDER)))
        key[at] = key[at] & seen | blank
    return key, per_text


@dataclass
class SortedTable:
    """Values by key; keys that it lacks have ``default``."""

    keys: np.ndarray
    values: np.ndarray
    default: float

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], self.default)


class KneserNey:
    """An interpolated model from the counts of distinct keys of one language."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.levels: list[tuple[SortedTable, SortedTable]] = []
        for n in range(ORDER, 0, -1):
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order].astype(np.float64)
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once else 0.5
            contexts, first, kinds = np.unique(keys >> np.uint64(16), return_index=True, return_counts=True)
            totals = np.add.reduceat(counts, first)
            own = np.maximum(counts - discount, 0) / np.repeat(totals, kinds)
            self.levels.append((SortedTable(keys, own, 0.0),
                                SortedTable(contexts, discount * kinds / totals, 1.0)))
            # shorter n-grams count in how many distinct longer ones they end
            keys, counts = np.unique(keys & np.uint64((1 << 16 * (n - 1)) - 1), return_counts=True)
        self.levels.reverse()

    def log_prob(self, keys: np.ndarray) -> np.ndarray:
        p = np.full(len(keys), 1 / 4096)
        for n, (own, rest) in enumerate(self.levels, 1):
            key = keys & np.uint64((1 << 16 * n) - 1)
            p = own[key] + rest[key >> np.uint64(16)] * p
        return np.log(p)


class LanguageModels:
    """The models of all languages, with one table of the keys that any of them has seen."""

    def __init__(self, counts: pd.DataFrame):
        self.langs = sorted(counts["lang"].unique())
        self.models = []
        for lang in self.langs:
            own = counts[counts["lang"] == lang]
            self.models.append(KneserNey(own["key"].to_numpy().view(np.uint64), own["n"].to_numpy()))
        self.keys = np.unique(counts["key"].to_numpy().view(np.uint64))
        self.table = self._all(self.keys).astype(np.float32)
        self.temperature = 1.0
        self.highest = np.full(len(self.langs), np.inf)

    def _all(self, keys: np.ndarray) -> np.ndarray:
        return np.array([m.log_prob(keys) for m in self.models]).reshape(len(self.models), len(keys)).T

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text under each language, and lengths."""
        keys, sizes = keys_of(texts)
        out = np.zeros((len(texts), len(self.langs)))
        full = sizes > 0
        if full.any():
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            logs = self.table[at]
            missed = np.flatnonzero(self.keys[at] != keys)
            if missed.size:
                new, back = np.unique(keys[missed], return_inverse=True)
                logs[missed] = self._all(new)[back]
            starts = (np.cumsum(sizes) - sizes)[full]
            out[full] = -np.add.reduceat(logs, starts, axis=0, dtype=np.float64) / sizes[full, None]
        return out, sizes

    def calibrate(self, texts: list[str], langs: list[str]) -> None:
        """Learn how sure a margin makes a prediction, and each language's usual range."""
        entropy, sizes = self.entropies(texts)
        true = np.array([self.langs.index(x) for x in langs])
        rows = np.arange(len(texts))
        losses = {t: -np.log(np.maximum(self._shares(entropy, sizes, t)[rows, true], 1e-9)).mean()
                  for t in 2.0 ** np.arange(8)}
        self.temperature = min(losses, key=losses.get)
        for k in range(len(self.langs)):
            own = entropy[(true == k) & (sizes > 0), k]
            if len(own):
                self.highest[k] = np.quantile(own, 0.99) * 1.1

    @staticmethod
    def _shares(entropy: np.ndarray, sizes: np.ndarray, temperature: float) -> np.ndarray:
        x = -(entropy - entropy.min(axis=1, keepdims=True)) * sizes[:, None] / temperature
        e = np.exp(x)
        return e / e.sum(axis=1, keepdims=True)

    def predict(self, texts: list[str]) -> pd.DataFrame:
        if not self.langs:
            return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0, "entropy": 0.0, "usual": False})
        entropy, sizes = self.entropies(texts)
        best = entropy.argmin(axis=1)
        rows = np.arange(len(texts))
        known = sizes > 0
        score = np.where(known, self._shares(entropy, sizes, self.temperature)[rows, best], 0.0)
        return pd.DataFrame({
            "lang_pred": np.where(known, np.array(self.langs, object)[best], UNDETERMINED), "score": score,
            "entropy": np.where(known, entropy[rows, best], 0.0),
            "usual": known & (entropy[rows, best] <= self.highest[best])})


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          sample_texts: int = SAMPLE_TEXTS) -> LanguageModels:
    """Fit models on about ``sample_texts`` labelled texts of each language, chosen by a hash.

    Rows without text or language are left out. Counting runs on the executors; the driver
    gets one row per distinct key of the sample. Without any label there are no
    languages, and every text is undetermined.
    """
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
            .where("text IS NOT NULL AND lang IS NOT NULL"))
    # every fifth chosen text is kept from the models and calibrates them
    totals = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    point = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = F.lit(False)
    for lang, n in totals.items():
        chosen = chosen | ((F.col("lang") == lang) & (point < sample_texts / n))
    sample = rows.where(chosen).withColumn("fold", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5))).checkpoint()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, own in batch.groupby("lang"):
                keys, n = np.unique(keys_of(own["text"].tolist())[0], return_counts=True)
                yield pd.DataFrame({"lang": lang, "key": keys.view(np.int64), "n": n})

    counts = (sample.where("fold > 0").select("lang", "text").mapInPandas(count, "lang string, key bigint, n bigint")
              .groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        counts = (sample.select("lang", "text").mapInPandas(count, "lang string, key bigint, n bigint")
                  .groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas())
    models = LanguageModels(counts)
    held = sample.where((F.col("fold") == 0) & F.col("lang").isin(models.langs)).select("lang", "text").toPandas()
    if len(held):
        models.calibrate(held["text"].tolist(), held["lang"].tolist())
    return models


def identify(docs: DataFrame, text: Column, models: LanguageModels, reject: bool = True) -> Column:
    """A struct ``lang_pred, score, entropy, usual`` for each whole text of ``docs``.

    ``und`` stands for a null text or one without a letter, with score 0; with ``reject``
    also for texts that are unusual for every language. Ties go to the first language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("lang_pred string, score double, entropy double, usual boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [shared.value.predict([t or "" for t in texts[i:i + 64]]) for i in range(0, len(texts), 64)]
            out = pd.concat(parts) if parts else shared.value.predict([])
            if reject:
                out.loc[~out["usual"], "lang_pred"] = UNDETERMINED
            yield out

    return predict(text)
