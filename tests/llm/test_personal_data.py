"""Personal data against plain patterns, one text at a time, and keys learnt from their contexts."""
import re

from pyspark.sql import functions as F

from stockyard.llm import pii

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, match):
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind != "phone" or 10 <= len(digits) <= 15


def by_hand(text):
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, pattern) in enumerate(PLAIN.items())
             for m in re.finditer(pattern, text or "") if valid(kind, m.group())]
    return ",".join(x[-1] for x in sorted(found))


def spans(docs):
    return {r.doc_id: (r.base, r.spans) for r in pii.find_personal_data(docs).select(
        "doc_id", pii.span_list(F.col("base")).alias("base"), pii.span_list(F.col("spans")).alias("spans")).collect()}


def test_fixed_patterns_match_the_plain_ones(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    found = spans(docs)
    expected = {r.doc_id: by_hand(r.text) for r in docs.collect()}
    assert {i: base for i, (base, _) in found.items()} == expected and any(expected.values())


def test_keys_are_found_where_they_share_a_context(spark):
    # The keys are made up for the test.
    key = lambda i: f"{i:040x}"
    rows = [(i, f"some words token = {key(i * 7919 + 1)} and more") for i in range(30)]
    rows += [(100, f"a lone checksum {key(5)} here"), (101, "token = short-key-77"), (102, "token = nothing"), (103, None), (104, "")]
    found = spans(spark.createDataFrame(rows, "doc_id long, text string"))
    assert all(found[i] == ("", "id:19:59") for i in range(30))
    assert [found[i][1] for i in range(100, 105)] == ["", "id:8:20", "", "", ""]


def test_no_rows(spark):
    assert spans(spark.createDataFrame([], "doc_id long, text string")) == {}
