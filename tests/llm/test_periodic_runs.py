"""Periodic runs agree with a plain scan of all lags."""
import hashlib
import random
import re

import numpy as np
import pytest

from stockyard.llm import queries
from stockyard.llm.periodic_runs import find_periodic_runs, scan_lags, split_by_frequency
from stockyard.llm.shingles import word_hashes
from tests.llm.corpus import SCHEMA, by_id, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words):
    found = {}
    for lag in range(1, len(words) // 3 + 1):
        begin = 0
        while begin + lag < len(words):
            end = begin
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end > begin and end + lag - begin >= max(24, 3 * lag):
                found.setdefault((begin, end + lag), lag)
            begin = end + 1
    return sorted((b, e - b, lag) for (b, e), lag in found.items())


def looping_texts(n, seed):
    """Made-up texts of nested and adjacent repetitions."""
    rng = random.Random(seed)
    for k in range(n):
        words = []
        for _ in range(rng.randint(1, 4)):
            phrase = [rng.choice("ab" if k % 3 else "abcdefgh") for _ in range(rng.randint(1, 30))]
            words += phrase * rng.randint(1, 9) + rng.choices("abcxyz", k=rng.randint(0, 4))
        if k % 5 == 0:
            words = (["a"] * rng.randint(9, 40) + words[:rng.randint(0, 20)]) * rng.randint(2, 5) + words
        yield " ".join(words)


def test_splitting_and_scanning_find_every_run():
    texts = list(looping_texts(600, 5))
    hashes = word_hashes(texts)
    lengths = np.array([len(h) for h in hashes])
    ends, found = np.cumsum(lengths), [[] for _ in texts]
    for begin, end in split_by_frequency(np.concatenate(hashes), lengths, 3, 24):
        doc = int(np.searchsorted(ends, begin, "right"))
        offset = begin - int(ends[doc] - lengths[doc])
        found[doc] += [(offset + s, n, q) for s, n, q in scan_lags(hashes[doc][offset:offset + end - begin], 3, 24)]
    assert [sorted(f) for f in found] == [plain_runs(t.split()) for t in texts]


def test_one_long_repetition_is_one_run():
    assert scan_lags(np.zeros(300_000, np.uint64), 3, 24) == [(0, 300_000, 1)]


def test_runs_of_documents(spark):
    texts = list(looping_texts(40, 8)) + [None, "", " \t", "one two", "a b \n" * 200, "é" * 500]
    docs = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(texts)] * 2, "doc_id long, text string, runs int")
    rows = find_periodic_runs(docs).collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        words = WORD.findall(texts[r.doc_id or 0] or "")
        runs = plain_runs(words)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert [tuple(x) for x in r.runs] == runs and r.n_words == len(words)
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_report_names_the_run_with_most_repetitions(spark):
    text = " ".join("x y".split() * 15 + ["stop"] + ["z"] * 30 + ["end"])   # exponents 15 and 30
    docs = spark.createDataFrame([(1, text), (2, "nothing here")], "doc_id long, text string")
    found = {r.doc_id: r for r in queries.periodic_passages(docs).collect()}
    assert tuple(found[1])[1:6] == (2, 31, 30, 1, 30000)
    assert found[1].runs_sha256 == hashlib.sha256(b"0,30,2\n31,30,1\n").hexdigest()
    assert found[1].collapsed_sha256 == hashlib.sha256(b"x y stop z end").hexdigest()
    assert tuple(found[2])[1:] == (0, None, None, None, None, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"nothing here").hexdigest())


def test_prose_and_nothing(spark):
    docs = documents(spark)
    assert {r.doc_id for r in find_periodic_runs(docs).collect()} == set(by_id(docs))
    assert find_periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
