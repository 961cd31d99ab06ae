"""Learned models over document text, built with Spark ML.

- Page layout: every dump page gets a rule label (invoice, service invoice, CV, junk,
  blank) from layout markers; a multinomial naive Bayes model over hashed word and
  character features then learns to tell the layouts apart from text alone, so pages
  whose labels or markers were lost to OCR noise still get a layout. Features are counted
  once and written down for training and scoring. Training is one aggregation pass; the
  split into training and held-out pages is a hash of the page key, so it is the same on
  every run and needs no shuffle.
- CV skill clusters: k-means over each CV's whole-word skill vector.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmine.operators.cv import SKILLS
from docmine.operators.rules import ITEM_PATTERN
from docmine.session import fresh_path

LAYOUTS = ["invoice", "service_invoice", "cv", "junk", "blank"]


def rule_layout(text: Column) -> Column:
    """Layout of a page from its markers (the labels the model learns from)."""
    t = F.coalesce(text, F.lit(""))
    blank = F.length(F.regexp_replace(t, r"\s", "")) == 0
    invoice = (t.contains("Désignation") | t.rlike(r"(?m)" + ITEM_PATTERN)
               | t.contains("Total H. Taxes") | t.rlike(r"(?m)^\|[^|\n]+\|[^|\n]+\|\s*\d+\s*\|"))
    service = t.rlike(r"(?i)Soit HT|TOTAL [AÀ] PAYER")
    cv = t.rlike(r"(?i)[\w.-]+@[\w.-]+") & t.rlike(r"(?i)comp[ée]tences|formation|exp[ée]rience|linkedin|github")
    return (F.when(blank, "blank").when(invoice, "invoice").when(service, "service_invoice")
            .when(cv, "cv").otherwise("junk"))


def held_out(key_cols: list[str], fraction: float = 0.2) -> Column:
    """Deterministic held-out flag from a hash of the key."""
    return (F.abs(F.xxhash64(*key_cols)) % 1000) < int(fraction * 1000)


def shape_tokens(text: Column) -> Column:
    """Tokens describing a page's shape: length, symbol and digit share (in tenths)."""
    t = F.coalesce(text, F.lit(""))
    n = F.length(t)
    symbols = F.length(F.regexp_replace(t, r"[\p{L}\p{Nd}\s]", ""))
    digits = F.length(F.regexp_replace(t, r"[^\p{Nd}]", ""))

    def share(part):
        return F.floor(F.try_divide(part * 10, n)).cast("string")
    return F.array(
        F.concat(F.lit("len"), F.floor(F.log2(n + 1)).cast("string")),
        F.concat(F.lit("sym"), F.coalesce(share(symbols), F.lit("none"))),
        F.concat(F.lit("dig"), F.coalesce(share(digits), F.lit("none"))))


def page_features(num_features: int = 1 << 16) -> Pipeline:
    """Words, character trigrams and shape tokens -> hashed counts."""
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\s|:;,]+", toLowercase=True)
    chars = RegexTokenizer(inputCol="text", outputCol="chars", pattern="", toLowercase=True, minTokenLength=1)
    trigrams = NGram(n=3, inputCol="chars", outputCol="trigrams")
    tf_words = HashingTF(numFeatures=num_features, inputCol="words", outputCol="tf_words")
    tf_chars = HashingTF(numFeatures=num_features, inputCol="trigrams", outputCol="tf_chars")
    tf_shape = HashingTF(numFeatures=1 << 10, inputCol="shape", outputCol="tf_shape")
    features = VectorAssembler(inputCols=["tf_words", "tf_chars", "tf_shape"], outputCol="features")
    return Pipeline(stages=[words, chars, trigrams, tf_words, tf_chars, tf_shape, features])


def page_layout_model() -> Pipeline:
    """Naive Bayes over the counts of ``page_features``."""
    labels = StringIndexerModel.from_labels(LAYOUTS, inputCol="rule_layout", outputCol="label",
                                            handleInvalid="keep")
    nb = NaiveBayes(modelType="multinomial", smoothing=1.0, featuresCol="features", labelCol="label")
    return Pipeline(stages=[labels, nb])


def classify_pages(pages: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rule label, learned prediction and held-out flag for every page of ``pages(text)``."""
    labelled = pages.select(*key_cols, F.coalesce("text", F.lit("")).alias("text"),
                            shape_tokens(F.col("text")).alias("shape"),
                            rule_layout(F.col("text")).alias("rule_layout"),
                            held_out(key_cols).alias("held_out"))
    path = fresh_path(pages.sparkSession, "page_features")
    (page_features().fit(labelled).transform(labelled)
     .select(*key_cols, "rule_layout", "held_out", "features").write.parquet(path))
    counted = pages.sparkSession.read.parquet(path)
    model = page_layout_model().fit(counted.where(~F.col("held_out")))
    scored = model.transform(counted)
    names = F.array(*[F.lit(x) for x in LAYOUTS])
    return scored.select(*key_cols, "rule_layout",
                         F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_layout"),
                         "held_out")


def skill_clusters(tags: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """``(Fichier, cluster, skills)``: k-means over the 22-skill presence vector of each CV."""
    cols = [F.array_contains("skills", s).cast("double").alias(f"s{i}") for i, s in enumerate(SKILLS)]
    vec = tags.select("Fichier", "skills", *cols)
    features = VectorAssembler(inputCols=[f"s{i}" for i in range(len(SKILLS))], outputCol="features")
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[features, km]).fit(vec)
    return model.transform(vec).select("Fichier", F.col("cluster").cast("int").alias("cluster"), "skills")
