"""The corpus operators applied to the tables of a folder, with digests in place of texts.

Each function takes a session and the folder and reads the whole table.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.exact_dedup import exact_duplicates
from stockyard.llm.language_id import held_out, identify, train
from stockyard.llm.mixture import mix_sources
from stockyard.llm.near_duplicates import near_duplicates
from stockyard.llm.packing import pack_documents
from stockyard.llm.periodic_runs import find_periodic_runs
from stockyard.llm.pii import KINDS, find_personal_data, span_list
from stockyard.llm.repeated_passages import remove_repeated
from stockyard.llm.repeated_windows import remove_known_passages
from stockyard.llm.sharding import shard_documents
from stockyard.llm.token_pages import documents_of, read_token_pages, write_token_pages
from stockyard.llm.tokens import tokenizer_path
from stockyard.llm.vector_search import quantise, top_k
from stockyard.llm.whitening import whiten
from stockyard.session import scratch_path


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data per document: matches by kind, a digest of their places, and all spans."""
    found = find_personal_data(_documents(spark, sf_dir))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))


def mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a 5 : 2 : 1 mix of the sources takes from each document."""
    return mix_sources(_documents(spark, sf_dir)).select("doc_id", "size", "source_size", "target", "taken")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents have the same text, and which one of each group stays."""
    return exact_duplicates(_documents(spark, sf_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents in 16 shards of nearly equal bytes, with each document's place in its shard."""
    return shard_documents(_documents(spark, sf_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, predicted by a filter trained on four fifths of them."""
    docs = _documents(spark, sf_dir)
    model = train(docs.where(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth embedding with all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), quantise(F.col("embedding")).alias("v"))
    return top_k(vectors.where("id % 100 = 0"), vectors, 10)


def token_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token pages and return what the pages hold for each."""
    path = scratch_path(spark, "token-pages")
    write_token_pages(_documents(spark, sf_dir), path, tokenizer_path())
    return documents_of(read_token_pages(spark, path))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in windows of 2048 tokens, each showing the corpus's mixture of sources."""
    return pack_documents(_documents(spark, sf_dir), tokenizer_path())


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 75% of their five-word shingles."""
    return near_duplicates(_documents(spark, sf_dir))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur elsewhere too."""
    return remove_repeated(_documents(spark, sf_dir)).drop("kept").withColumn("has_repeats", F.col("n_removed") > 0)


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the 32 strongest components of all embeddings, each with unit variance."""
    damaged = "embedding is null or exists(embedding, c -> c is null or isnan(c) or abs(c) = double('infinity'))"
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").where(f"not ({damaged})").select(
        F.col("vec_id").alias("id"), F.expr("transform(embedding, c -> floor(64 * double(c)) + 1000000)").alias("v"))
    white, fit = whiten(vectors, 32)
    count, explained, error = (fit.n, fit.explained.tolist(), fit.identity_error) if fit else (0, [], 0.0)
    return white.select(F.col("id").alias("vec_id"), F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("place") + 1).alias("explained"), F.lit(error).alias("identity_error"))


def periodic_passages(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs it has, the one with most repetitions, and digests of all runs and of the rest."""
    more = "a.length * b.period - b.length * a.period"
    order = f"case when {more} != 0 then int(sign(-({more}))) when a.start != b.start then int(sign(a.start - b.start)) else int(sign(a.period - b.period)) end"
    found = find_periodic_runs(docs).withColumn("top", F.expr(f"try_element_at(array_sort(runs, (a, b) -> {order}), 1)"))
    lines = F.expr(r"array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
                        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
                        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def known_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the passages of 50 or more words that earlier ones hold."""
    found = remove_known_passages(_documents(spark, sf_dir))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256", (F.col("n_removed") > 0).alias("has_repeats"))
