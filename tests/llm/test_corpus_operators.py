"""Corpus operators agree with brute-force versions on small made-up corpora."""
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockyard.llm import exact_dedup, language_id, mixture, near_duplicates, packing, pii, repeated_passages, sharding, token_pages, tokens, vector_search
from stockyard.session import scratch_path
from tests.llm.corpus import SCHEMA, by_id, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_keep_the_smallest_id(spark, docs, nothing):
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t) for i, t in by_id(docs).items()}
    groups = defaultdict(list)
    for i, t in normal.items():
        groups[t].append(i)
    for r in exact_dedup.exact_duplicates(docs).collect():
        same = groups[normal[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), r.doc_id == min(same))
        assert bytes(r.digest) == hashlib.sha256(normal[r.doc_id].encode()).digest()
    assert sorted(r.doc_id for r in exact_dedup.drop_exact_duplicates(docs.union(docs)).collect()) == sorted(map(min, groups.values()))
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_later_batches_are_compared_with_the_index(spark):
    index = exact_dedup.DigestIndex(spark, scratch_path(spark, "index"), 4)
    batch = lambda *rows: spark.createDataFrame(list(rows), "doc_id long, text string")
    assert exact_dedup.drop_exact_duplicates(batch((5, "a b"), (6, "a  b")), index).count() == 1
    kept = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.exact_duplicates(batch((1, "a\tb"), (2, "new")), index).collect()}
    assert kept == {1: (5, False), 2: (2, True)}


def similar_components(texts, size=5, threshold=75):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t))
        k = min(size, len(w))
        sets[i] = {tuple(w[j:j + k]) for j in range(len(w) - k + 1)} if k else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= threshold * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_near_duplicates_find_every_link(docs, nothing):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    expected = similar_components(by_id(docs))
    assert found == expected
    kept = {r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()}
    assert kept == {i for i, (_, c) in expected.items() if i == c}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_near_duplicates_link_a_chain_whose_ends_differ(spark):
    base = [f"w{i}" for i in range(200)]
    rows = [(k, " ".join(base[4 * k:4 * k + 120])) for k in range(15)]
    chain = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(chain).collect()}
    assert found == similar_components(dict(rows)) and {c for _, c in found.values()} == {0}


@pytest.mark.parametrize("family", [2, 40])
def test_near_duplicates_find_extended_copies(spark, family):
    # Made-up texts; each copy adds words of its own, up to the threshold and beyond.
    rows = []
    for f in range(6):
        base = [f"w{f}x{i}" for i in range(304)]
        for k in range(family):
            added = [f"n{f}x{k}x{i}" for i in range(0 if k == 0 else [66, 80, 99, 101][(f + k) % 4])]
            rows.append((len(rows), " ".join(base + added if k % 2 else added + base)))
    data = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(data).collect()}
    assert found == similar_components(dict(rows))


def test_missing_and_repeated_ids_lose_no_text(spark):
    # Made-up texts without anything in common but two near copies.
    text = lambda i: " ".join(f"{chr(97 + i)}{chr(97 + j % 26)}{chr(97 + j // 26)}" for j in range(60))
    rows = [(None, text(0)), (None, text(1)), (7, text(2)), (7, text(3)), (7, text(4) + " more"), (8, text(4)), (2 ** 60 + 1, text(5))]
    data = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string")
    found = lambda kept: sorted((r.text, r.doc_id) for r in kept.collect())
    expected = sorted((t, i) for i, t in rows)
    assert found(language_id.drop_unidentified(data, language_id.train(data))) == expected
    assert found(exact_dedup.drop_exact_duplicates(data.union(data))) == expected
    assert found(near_duplicates.drop_near_duplicates(data.union(data))) == [x for x in expected if x[1] != 8]


def test_repeated_passages_are_cut_to_the_byte(docs, nothing):
    texts = {i: t.encode() for i, t in by_id(docs).items()}
    seen = Counter(t[i:i + 400] for t in texts.values() for i in range(len(t) - 399))
    for r in repeated_passages.remove_repeated(docs).collect():
        text, gone = texts[r.doc_id], set()
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                gone.update(range(i, i + 400))
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(text), len(gone), spans, hashlib.sha256(kept).hexdigest())
    assert repeated_passages.remove_repeated(nothing).count() == 0


def test_mixture_meets_its_targets_with_whole_copies(docs, nothing):
    rows = mixture.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    taken, source = Counter(), {r.doc_id: r.source for r in docs.collect()}
    for r in rows:
        assert r["size"] == len(WORD.findall(by_id_cache(docs)[r.doc_id])) and r.taken == r.copies * r["size"] <= 3 * r["size"]
        taken[source[r.doc_id]] += r.taken
    for s, target in {source[r.doc_id]: r.target for r in rows}.items():
        # One text of the null source is longer than its target.
        assert abs(taken[s] - target) <= (0.05 * target + 5 if s else 2500)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixture.mix_sources(docs.repartition(5)).collect()))
    assert mixture.take_mix(docs).count() == sum(r.copies for r in rows)
    assert mixture.mix_sources(nothing).count() == 0


def test_mixture_answers_for_rows_with_one_or_no_id(spark):
    n = 300_000
    same = spark.range(n).select(F.lit(7).cast("long").alias("doc_id"), F.lit("a b").alias("text"), F.when(F.col("id") % 100 > 0, "x").otherwise("y").alias("source"))
    assert mixture.mix_sources(same).count() == n
    none = same.limit(1000).withColumn("doc_id", F.lit(None).cast("long"))
    assert mixture.take_mix(none).count() == mixture.mix_sources(none).agg(F.sum("copies")).first()[0] > 0


_texts = {}


def by_id_cache(docs):
    if not _texts:
        _texts.update(by_id(docs))
    return _texts


def test_shards_are_even_and_growing_moves_few_slots(docs, nothing):
    rows = sharding.shard_documents(docs, 4).collect()
    places, size = defaultdict(list), Counter()
    for r in rows:
        places[r.shard].append(r.place)
        size[r.shard] += r["size"]
    assert all(sorted(p) == list(range(len(p))) for p in places.values()) and len(rows) == docs.count()
    assert sharding.shard_documents(nothing).count() == 0
    loads = [100 + i % 7 for i in range(512)]
    old = sharding.rebalance([i % 8 for i in range(512)], loads, 8)
    new = sharding.rebalance(old, loads, 9)
    moved = [i for i in range(512) if old[i] != new[i]]
    total = [sum(w for w, s in zip(loads, new) if s == shard) for shard in range(9)]
    assert max(total) - min(total) <= 110 and all(new[i] == 8 for i in moved)


def test_personal_data_patterns_and_learnt_identifiers(spark):
    # All identifiers here are made up for the test.
    contacts = [(i, f"Please write to account holder u{i}x@mail.example today") for i in range(30)]
    unseen = [(100, "Please write to account holder KX-99812-Q today"), (101, "nothing here"), (102, None),
              (103, "é 4111 1111 1111 1111 and 1.2.3.4.5, 999.1.1.1; +1 (555) 010-9999 a@b.c_d@e.f 4111 1111 1111 1112")]
    found = {r.doc_id: r for r in pii.find_personal_data(spark.createDataFrame(contacts + unseen, "doc_id long, text string")).select(
        "doc_id", pii.span_list(F.col("base")).alias("base"), pii.span_list(F.col("spans")).alias("spans")).collect()}
    assert len(found) == 34 and (found[101].spans, found[102].spans) == ("", "")
    assert (found[100].base, found[100].spans) == ("", "id:31:41")
    assert found[103].base == "card:2:21,ip:26:33,phone:48:65,email:66:71,email:71:77"


def test_identifiers_in_lists_and_at_the_start_are_learnt(spark):
    # All identifiers here are made up for the test.
    dense = [(i, f"mail u{i}x@mail.example or v{i}x@mail.example w{i}x@mail.example") for i in range(30)]
    unseen = [(100, "mail KX-99812-Q"), (101, "mail u1x@mail.example or KX-99812-Q"), (102, "mail u1x@mail.example or v1x@mail.example KX-99812-Q"),
              (103, "fax KX-99812-R")]
    found = {r.doc_id: r.spans for r in pii.find_personal_data(spark.createDataFrame(dense + unseen, "doc_id long, text string")).select(
        "doc_id", pii.span_list(F.col("spans")).alias("spans")).collect()}
    assert [found[i].split(",")[-1] for i in range(100, 104)] == ["id:5:15", "id:25:35", "id:42:52", ""]


def test_language_filter_on_held_out_texts(spark):
    # Two invented languages with different letters in common words.
    rng = np.random.default_rng(5)
    lexicon = {"aa": ["mora", "tavi", "selo", "nari"], "bb": ["krusz", "wytch", "brzen", "mora"]}
    rows = [(i, " ".join(rng.choice(lexicon[lang], 12)), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    data = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 34 !", "aa"), (902, "", None)], "doc_id long, text string, lang string")
    model = language_id.train(data.where(~language_id.held_out()))
    found = {r.doc_id: r for r in language_id.identify(data, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"} and all(0 <= r.score <= 1 for r in found.values())
    assert language_id.drop_unidentified(data, model).count() == 200


def test_rare_languages_are_learnt_and_no_labels_drop_nothing(spark):
    # Seventy invented languages, each with letters of its own; the last ones have two short texts.
    def text(lang, n):
        letters = [chr(0x4E00 + 40 * lang + i) for i in range(40)]
        return " ".join("".join(letters[(7 * i + j * (n + 1)) % 40] for j in range(6)) for i in range(30))
    rows = [(100 * lang + n, text(lang, n % 2), f"l{lang:02}") for lang in range(70) for n in range(6 if lang < 64 else 2)]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(data)
    assert {r.doc_id: r.lang_pred for r in language_id.identify(data, model).collect()} == {i: lang for i, _, lang in rows}
    assert language_id.drop_unidentified(data, model).count() == len(rows)
    unlabelled = data.withColumn("lang", F.lit(None).cast("string"))
    assert language_id.drop_unidentified(unlabelled, language_id.train(unlabelled)).count() == len(rows)


def test_tokens_pages_and_packing_round_trip(spark, docs, nothing):
    path = tokens.tokenizer_path()
    library = Tokenizer.from_file(path)
    texts = {i: library.encode(t, add_special_tokens=False).ids for i, t in by_id(docs).items()}
    folder = scratch_path(spark, "pages")
    token_pages.write_token_pages(docs, folder, path)
    start = 0
    for r in sorted(token_pages.documents_of(token_pages.read_token_pages(spark, folder)).collect()):
        ids = np.array(texts[r.doc_id] + [0], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    stream, pieces = defaultdict(int), defaultdict(bytes)
    for r in sorted(packing.pack_documents(docs, path, window=64, with_ids=True).collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == stream[r.sequence_id]
        stream[r.sequence_id] += r.length
        pieces[r.doc_id] += bytes(r.ids)
    assert pieces == {i: np.array(ids + [1], "<u4").tobytes() for i, ids in texts.items()}
    assert all(stream[i] == 64 for i in range(len(stream) - 1))
    assert packing.pack_documents(nothing, path).count() == 0


@pytest.mark.parametrize("text", ["a  b", "a\n b", "a \n\n  b\n", " x", "x ", "it's\tfine\r\n", "\n\na", "a  b", "a\x1c b", "\0 a",
                                  "x1²é漢字٣ ՠա🙂!!", "a <|endoftext|>b", "they're 're", "\x7f\x80 ß\xad"])
def test_words_are_cut_where_the_tokenizer_cuts(text):
    coder = tokens.WordTokenizer(tokens.tokenizer_path())
    ids = np.frombuffer(coder.encode([text])[0], "<u4").tolist()
    assert ids == coder.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("top", [2, 5000, 2 ** 63])
def test_packed_words_decode_from_any_block(top):
    ids = np.random.default_rng(1).integers(0, top, 1000, np.uint64)
    words, offsets, escaped = token_pages.pack(ids)
    assert (token_pages.unpack(words, escaped) == ids).all()
    assert (token_pages.unpack(words[offsets[3]:], escaped) == ids[3 * token_pages.BLOCK:]).all()


def test_search_is_exact(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-9, 9, 8) / 64]) for i in range(700)] + [(700, None), (701, [1.0, float("nan")]), (702, [float("inf")]), (703, [])]
    vectors = spark.createDataFrame(rows, "id long, e array<float>").select("id", vector_search.quantise(F.col("e")).alias("v"))
    found = defaultdict(list)
    for r in vector_search.top_k(vectors.where("id % 50 = 0"), vectors, 10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((-r.score, r.vec_id))
    exact = {i: np.floor(np.array(e) * 1024).astype(int) for i, e in rows[:700]} | {703: np.zeros(8, int)}
    assert found == {q: sorted((-int(exact[q] @ v), i) for i, v in exact.items() if i != q)[:10] for q in range(0, 700, 50)}
