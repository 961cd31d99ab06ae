"""Full-text search over recognised documents, ranked by BM25.

Case and accents don't matter: texts and search words are decomposed, lose their combining
marks and go to lower case. Only the normal form needs Python; words are split and counted in the JVM.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from docmine.session import ensure_checkpoint_dir

WORD = r"[\p{L}\p{Nd}]+"
SATURATION, LENGTH_SHARE = 1.2, 0.75  # the usual BM25 constants k1 and b
PREVIEW = 300


def plain(text: str | None) -> str:
    """Lower case without accents."""
    marked = unicodedata.normalize("NFD", text or "")
    return "".join(c for c in marked if not unicodedata.category(c).startswith("M")).lower()


@F.pandas_udf(StringType())
def plain_text(texts: pd.Series) -> pd.Series:
    return texts.map(plain)


def search_documents(texts: DataFrame, query: str) -> DataFrame:
    """``path, score, preview`` of every row of ``path, text`` that holds a word of ``query``, best first.

    Counts per document are checkpointed, so texts are recognised and read once; the corpus figures that
    the score needs (documents, mean length, documents per word) reach Spark's driver as one row.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    wanted = sorted(set(re.findall(r"[^\W_]+", plain(query))))
    words = F.regexp_extract_all(plain_text("text"), F.lit(WORD), F.lit(0))
    counted = texts.select("path", F.substring("text", 1, PREVIEW).alias("preview"), words.alias("words"))
    uses = [(F.size("words") - F.size(F.array_remove("words", own))).alias(f"n{k}") for k, own in enumerate(wanted)]
    counted = counted.select("path", "preview", F.size("words").alias("length"), *uses).checkpoint()

    corpus = counted.agg(F.count(F.lit(1)).alias("documents"), F.avg("length").alias("length"),
                         *[F.count_if(F.col(f"n{k}") > 0).alias(f"n{k}") for k in range(len(wanted))]).first()
    norm = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(corpus["length"] or 1.0))
    score, found = F.lit(0.0), F.lit(False)
    for k in range(len(wanted)):
        holding, used = corpus[f"n{k}"], F.col(f"n{k}")
        rarity = F.log(F.lit(1 + (corpus["documents"] - holding + 0.5) / (holding + 0.5)))
        score = score + rarity * (SATURATION + 1) * used / (used + norm)
        found = found | (used > 0)
    return counted.where(found).select("path", score.alias("score"), "preview").orderBy(F.desc("score"), "path")
