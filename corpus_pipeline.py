"""Prepare a corpus for training: five stages, each written out before the next one starts.

Language identification drops texts in no known language, exact and near duplicates go,
sources are mixed to their weights, and the result is packed into windows of tokens. Every
stage reads all that the one before it kept.
"""
from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stockyard.llm.exact_dedup import drop_exact_duplicates
from stockyard.llm.language_id import drop_unidentified, train
from stockyard.llm.mixture import take_mix
from stockyard.llm.near_duplicates import drop_near_duplicates
from stockyard.llm.packing import pack_documents
from stockyard.llm.tables import materialise
from stockyard.llm.tokens import tokenizer_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told; the labels to learn from are the documents' own."""
    return drop_unidentified(docs, train(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return drop_exact_duplicates(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of documents that share most of their shingles."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into windows of 2048 tokens, ids included."""
    return pack_documents(docs, tokenizer_path(), with_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_similar),
    ("mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
