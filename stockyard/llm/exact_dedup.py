"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A new batch is reduced to its
distinct digests, those already indexed are removed by a sort-merge anti-join that reads
the index without shuffling it, and the rest are appended.

Texts are equal when they are identical after each run of white space (blank, tab, line
feed, vertical tab, form feed, carriage return) is replaced by one blank. A null text
counts as empty, and empty texts equal each other. Of equal rows the one with the smallest
doc_id stays; among repeated rows with that same doc_id, exactly one. A text that an
earlier batch brought in is never kept again. An empty table gives an empty result.
"""
from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.tables import materialise, shuffle_partitions
from stockyard.session import scratch_path

# Runs of white space other than a single blank, which already is what it becomes.
_WIDE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of the text with its white space normalised."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), _WIDE_SPACE, " "), 256))


class DigestIndex:
    """All text digests seen so far, each with the doc_id that was kept for it.

    ``path`` is a folder on shared storage. Opening an existing index needs the number of
    buckets it was created with; about one bucket per 200 MB of index is a good size.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark, self.buckets = spark, buckets
        self.name = "digest_index_" + hashlib.md5(path.encode()).hexdigest()
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'")

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def append_new(self, digests: DataFrame) -> None:
        """Add the rows of ``digests`` (distinct digest, keep_id) whose digest is not indexed yet."""
        new = digests.join(self.table().hint("merge"), "digest", "left_anti")
        new.select("digest", "keep_id").repartition(self.buckets, "digest").write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)


def exact_duplicates(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """Compare ``docs`` (doc_id, text) with each other and with ``index``, and extend the index.

    Returns one row per input row: doc_id, keep_id (the row that stays), group_size (rows
    of this batch with the same text), kept, digest. Without an index a new one is made in
    the scratch folder.
    """
    spark = docs.sparkSession
    index = index or DigestIndex(spark, scratch_path(spark, "digest-index"), shuffle_partitions(docs))
    rows = materialise(docs.select("doc_id", text_digest(F.col("text")).alias("digest"),
                                   F.monotonically_increasing_id().alias("row")), "digests")
    groups = materialise(rows.groupBy("digest").agg(F.min(F.struct("doc_id", "row")).alias("first"),
                                                    F.count("*").alias("group_size")), "digest-groups")
    seen = materialise(index.table(), "digests-before")
    index.append_new(groups.select("digest", F.col("first.doc_id").alias("keep_id")))
    known = seen.select("digest", F.lit(True).alias("seen"))
    # Written out before the join with all rows, so that the join may split the rows of a very common text.
    classes = materialise(groups.join(index.table(), "digest").join(known, "digest", "left").select(
        "digest", "keep_id", "group_size", F.when(F.col("seen").isNull(), F.col("first.row")).alias("keep_row")), "digest-classes")
    return rows.join(classes, "digest").select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"), "digest")


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns, whatever these are called."""
    kept = exact_duplicates(docs, index).where("kept").select(F.col("doc_id").alias("_kept_id"), F.col("digest").alias("_kept_digest"))
    packed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("_id"), text_digest(F.col("text")).alias("_digest"))
    return packed.join(kept, F.col("_id").eqNullSafe(F.col("_kept_id")) & (F.col("_digest") == F.col("_kept_digest")), "left_semi").dropDuplicates(["_digest"]).select("doc.*")
