"""Learning jobs: page layout classification of dumps and CV skill clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docmine.operators import dumps as dm
from docmine.operators import learning
from docmine.plans.documents import cv_skill_tags_whole_word
from docmine.plans.extraction import materialise
from docmine.sources.tables import read_table


def page_layout_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dump page with its rule layout, the learned layout and its held-out flag."""
    pages = materialise(dm.split_dump_pages(read_table(spark, tables_dir, "invoice_dumps")), "dump_pages")
    return learning.classify_pages(pages, dm.PAGE_KEY)


def cv_skill_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CVs grouped by the similarity of their whole-word skill profiles."""
    return learning.skill_clusters(cv_skill_tags_whole_word(spark, tables_dir))
