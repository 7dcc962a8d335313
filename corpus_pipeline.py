"""From raw documents to packed training sequences, a stage at a time.

Each stage takes the documents that the one before it left, as a written table, and returns
those it keeps. The last returns the training sequence that every piece of text goes to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atelier.llm import mixing, packing, quality, simhash, substring_dedup
from atelier.llm.text import read_table
from atelier.session import materialize


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that read like trusted text of their language."""
    return quality.keep_good_documents(docs, read_table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    return simhash.keep_first_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that earlier ones have."""
    return substring_dedup.cut_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as their source's share of the mix takes them."""
    return mixing.mixed_documents(docs, read_table(spark, root, "labels"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The sequence of each piece of each document."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``, writing what each stage leaves."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root), "corpus_pipeline")
    return STAGES[-1][1](spark, docs, root)
