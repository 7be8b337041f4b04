"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, data_dir) and returns the documents that stay, with
their columns; the last one returns the packed pieces. Every result is written as
Parquet below ``spark.checkpoint.dir`` and read again, so a stage never repeats the
work of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skuforge.llm.exact_copies import without_exact_copies
from skuforge.llm.language import in_known_language
from skuforge.llm.near_copies import without_near_copies
from skuforge.llm.packing import pack_documents
from skuforge.llm.passages import without_repeated_passages
from skuforge.llm.storage import read, saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a text in one of the labelled languages."""
    return in_known_language(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of identical texts."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return without_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that another document keeps."""
    return without_repeated_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 2,048 tokens.

    Executors still hold memory of the stages before, so texts are encoded in small portions.
    """
    return pack_documents(docs, at_once=3_000_000)


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
