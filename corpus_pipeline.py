"""From raw documents to a training mix, stage by stage.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, sf_dir)`` and returns
documents with the columns it was given; the last adds how often a document stands in the mix. ``run``
writes each result under the shared work folder and reads it back for the next stage, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmine.llm import secret_scan
from docmine.llm.decontamination import without_leaks
from docmine.llm.jaccard_join import jaccard_join
from docmine.llm.line_quality import line_quality
from docmine.llm.mixing import mix_sources
from docmine.session import fresh_path
from docmine.sources.tables import read_table


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail and with ``n_chars`` brought up to date."""
    # exploded, so that no filter moves below the verdict and asks for it again
    judged = docs.select("*", F.explode(F.array(line_quality(F.col("text")))).alias("_found")).where("_found.kept")
    cleaned = judged.withColumn("_changed", F.col("text") != F.col("_found.clean_text")).withColumn("text", F.col("_found.clean_text"))
    return cleaned.withColumn("n_chars", F.when(F.col("_changed"), F.length("text").cast("bigint"))
                              .otherwise(F.col("n_chars"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near duplicates.

    Rows without an id all stay; of rows that repeat an id with another text, all stay if one does.
    """
    firsts = jaccard_join(docs).where("doc_id = class_id").select("doc_id").distinct()
    return (docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
            .unionByName(docs.where("doc_id IS NULL")).select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret replaced by a mark and ``n_chars`` brought up to date."""
    model = secret_scan.train(secret_scan.samples_from(docs))
    found = docs.withColumn("_spans", secret_scan.find_secrets(F.col("text"), model))
    clean = found.withColumn("text", secret_scan.redact(F.col("text"), F.col("_spans")))
    return clean.withColumn("n_chars", F.when(F.size("_spans") > 0, F.length("text").cast("bigint"))
                            .otherwise(F.col("n_chars"))).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, with ``copies``: how often each is to be read.

    Rows are numbered and written first, so each keeps its own copies, whether or not its id is null or repeated.
    """
    path = fresh_path(spark, "corpus")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    taken = mix_sources(rows, carry=("_row",)).where("copies > 0").select("_row", "copies")
    return rows.join(taken, "_row").drop("_row")


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
