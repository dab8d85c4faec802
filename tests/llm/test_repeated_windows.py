"""Passages of earlier documents are removed to the word."""
import hashlib
import random
import re

import pytest

from stockyard.llm.repeated_windows import remove_known_passages
from tests.llm.corpus import SCHEMA, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, window):
    """(doc_id, words, removed words, digest of the rest) of each row, compared window by window."""
    late = lambda i: (i is None, i or 0)
    words, first = [(i, WORD.findall(t or "")) for i, t in rows], {}
    for i, w in words:
        for j in range(len(w) - window + 1):
            key = tuple(w[j:j + window])
            first[key] = min(first.get(key, late(i)), late(i))
    result = []
    for i, w in words:
        gone = {k for j in range(len(w) - window + 1) if first[tuple(w[j:j + window])] < late(i) for k in range(j, j + window)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        result.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(result, key=str)


def found(docs, window):
    rows = remove_known_passages(docs, window).collect()
    assert all((r.kept is None) == (r.n_removed == 0) for r in rows)
    return sorted((tuple(r)[:4] for r in rows), key=str)


@pytest.mark.parametrize("window", [50, 7])
def test_prose_with_copies_and_a_shared_passage(spark, window):
    docs = documents(spark)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert found(docs, window) == expected(rows, window)


def test_passages_at_every_offset_and_odd_ids(spark):
    # Made-up texts: pieces of one passage, shifted against the blocks, between words of their own.
    rng = random.Random(2)
    passage = [f"p{i}" for i in range(140)]
    rows = []
    for i in range(150):
        begin, size = rng.randrange(0, 80), rng.choice([49, 50, 51, 60, 75])
        own = [f"w{i}x{j}" for j in range(rng.randrange(0, 60))]
        rows.append((rng.choice([None, 5, i, i, i, 2 ** 60 + i]), " ".join(own + passage[begin:begin + size] + own[:3] + passage[:rng.choice([0, 55])])))
    rows += rows[:20]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert found(docs, 50) == expected(rows, 50)


def test_a_passage_in_most_documents(spark):
    common = " ".join(f"c{j}" for j in range(60))
    rows = [(i, f"{common} own{i} {common if i % 3 else ''}") for i in range(6000)]
    changed = {r.doc_id: r.n_removed for r in remove_known_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert changed == {i: 0 if i == 0 else 120 if i % 3 else 60 for i in range(6000)}


def test_nothing(spark):
    assert remove_known_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bitmap_keeps_every_member(spark):
    from pyspark.sql import functions as F
    from stockyard.llm.tables import likely_among
    rows = spark.range(20000).select(F.xxhash64("id").alias("h"), "id")
    left = {r.id for r in likely_among(rows, "h", rows.where("id % 10 = 3").select("h")).collect()}
    assert left >= set(range(3, 20000, 10)) and len(left) < 2100
