"""Line-first text cleaning: judge every line, drop the failing ones, then reject
documents that lose too much of their text.

A line fails when it is a table or navigation row (words parted by bars), is marked up
with stray symbols, is shouted in capitals, repeats few words over and over, repeats an
earlier line, holds known boilerplate, or has no sentence mark although it is longer
than a heading. Lines without a word are neither kept nor counted as lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as symbols, and the ASCII white space that parts words.
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?:;…。！？"
BOILERPLATE = (
    "all rights reserved", "cookie policy", "privacy policy", "terms of use", "terms of service", "click here",
    "sign up for", "subscribe to", "javascript is disabled", "javascript is required", "licensed under", "©")

VERDICT = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
           "base_failed boolean, lost_share double, clean_text string, kept boolean")


@dataclass(frozen=True)
class LineRules:
    """Thresholds: ``max_lost`` is the share of word characters a document may lose,
    ``min_words`` and ``max_repeat_percent`` reject a document whatever its lines are."""

    max_lost: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50
    max_marked_words: float = 0.3
    min_distinct_words: float = 0.35
    heading_words: int = 8


def repeated_window_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice among ``words``."""
    n = len(words)
    if n < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    w = h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1]
    w = w * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    s = np.sort(w)
    twice = s[1:][s[1:] == s[:-1]]
    if not twice.size:
        return 0
    hit = np.isin(w, twice)
    covered = np.zeros(n, bool)
    for k in range(3):
        covered[k:n - 2 + k] |= hit
    return int(covered.sum())


def line_fails(line: str, words: list[str], rules: LineRules) -> bool:
    """Whether one line with at least one word breaks a rule (repeats of lines aside)."""
    n = len(words)
    if line.count("|") > 0.2 * n or sum(line.count(c) for c in SYMBOLS) > rules.max_marked_words * n:
        return True
    if n >= 5 and line.isupper():
        return True
    if n >= 20 and len(set(words)) < rules.min_distinct_words * min(n, 200):
        return True
    lower = line.lower()
    if any(phrase in lower for phrase in BOILERPLATE):
        return True
    return n > rules.heading_words and not any(c in line for c in SENTENCE_ENDS)


def judge(text: str | None, rules: LineRules) -> tuple:
    """The fields of ``VERDICT`` for one text; null counts as empty."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes part at ASCII white space only
    size = len(text) - sum(text.count(c) for c in SPACES)
    repeats = repeated_window_words(words)
    seen: set[str] = set()
    kept, lost, again = [], 0, 0
    for line in text.split("\n"):
        own = line.split()
        if not line.strip(SPACES):
            continue
        known = line in seen
        again += known
        seen.add(line)
        if known or line_fails(line, own or [line], rules):
            lost += len(line) - sum(line.count(c) for c in SPACES)
        else:
            kept.append(line)
    failed = len(words) < rules.min_words or 100 * repeats > rules.max_repeat_percent * len(words)
    share = lost / size if size else 0.0
    return (len(words), size, sum(text.count(c) for c in SYMBOLS), again, repeats, failed, share,
            "\n".join(kept), not failed and share <= rules.max_lost)


def line_quality(text: Column, rules: LineRules = LineRules()) -> Column:
    """A struct of ``VERDICT`` for each whole text.

    Null and empty texts have zero counts and are rejected for their length. The result
    depends on the row's text alone, so repeated rows agree and other columns don't matter.
    """
    names = [field.split()[0] for field in VERDICT.split(", ")]

    @F.pandas_udf(VERDICT)
    def verdicts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([judge(t, rules) for t in texts], columns=names)

    return verdicts(text)
