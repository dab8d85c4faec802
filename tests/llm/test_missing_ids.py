"""Ids beyond 2^53 survive beside missing ones, whatever carries them."""
import pytest

from stockyard.llm import language_id, packing, token_pages, tokens
from stockyard.session import scratch_path

BIG = 2 ** 60 + 1


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(BIG, "some words", "en", "a"), (None, "more words", "en", None), (None, None, None, "a")],
                                 "doc_id long, text string, lang string, source string").coalesce(1)


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=str)


def test_languages(docs):
    assert ids(language_id.identify(docs, language_id.train(docs))) == [BIG, None, None]


def test_packed_windows(docs):
    assert ids(packing.pack_documents(docs, tokens.tokenizer_path())) == [BIG, None, None]


def test_token_pages(spark, docs):
    path = scratch_path(spark, "pages")
    token_pages.write_token_pages(docs, path, tokens.tokenizer_path())
    found = token_pages.documents_of(token_pages.read_token_pages(spark, path)).orderBy("start").collect()
    assert [(r.doc_id, r.start) for r in found][0] == (None, 0) and found[2].doc_id == BIG
