"""Documents whose sets of word shingles have a Jaccard similarity above a threshold.

Documents with equal sets become one node. Of a set with a similar partner, at least the
threshold's part occurs in other sets too. So the first step finds, for every node, how many of
its shingles do (see ``packets``), and most nodes are done. The others meet by prefixes:

1. How common each of their shingles is gives the first global order, rare ones first. Two
   similar sets share one of the first few elements under any order of all shingles, if "few"
   is the part that the threshold lets them differ in. Nodes that share such an element are
   joined into groups.
2. Within a group the same is done under a second global order. Only nodes that are together
   in the groupings of both orders meet.
3. In each group all nodes are compared with the most typical one. Those similar to it are
   connected. Each of the others is compared with all nodes of its group, in blocks of
   bounded size. No link between two components can be missed, since at most one of its two
   ends was similar to the typical node and the other end has been compared with everything.

Links decide components; a component's id is its smallest doc_id. Rows are told apart by a
key made of id and text, since ids may be missing or repeated.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.llm.components import connected_components
from stockyard.llm.packets import NOBODY, PACKET, answers, bucket_of, meet, pieces, questions, repeated
from stockyard.llm.shingles import mix, shingle_sets
from stockyard.llm.tables import likely_among, materialise, shuffle_partitions

BLOCK_SHINGLES = 1 << 19    # shingles stored in one row, or compared at once
TEXTS = 512                 # texts whose sets are made at once
CLASS_BITS = 58             # an element's place in the first order: 6 bits tell how common it is, the others are its hash
_HASH = np.uint64((1 << CLASS_BITS) - 1)


def _node(found: np.ndarray) -> int:
    """One number for a whole set, 0 for an empty one."""
    return int(mix(np.array([np.add.reduce(mix(found + np.uint64(1))) ^ np.uint64(len(found))]))[0].astype(np.int64)) if len(found) else 0


def in_first_order(hashes: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """Elements by rising frequency, in steps of a quarter, then by hash."""
    level = np.minimum(np.round(3 * np.log2(frequency)), 63).astype(np.uint64)
    return (level << np.uint64(CLASS_BITS)) | (hashes >> np.uint64(64 - CLASS_BITS))


def in_second_order(elements: np.ndarray) -> np.ndarray:
    """Elements by much coarser steps of frequency, then against their hash."""
    return ((elements >> np.uint64(CLASS_BITS)) // np.uint64(6) << np.uint64(CLASS_BITS)) | (~elements & _HASH)


def _share_element(postings: DataFrame) -> DataFrame:
    """Components of the nodes in ``postings`` (token, node) that share a token; nodes that share none are left out."""
    least = postings.groupBy("token").agg(F.min("node").alias("a"), F.count("*").alias("nodes")).where("nodes > 1").select("token", "a")
    return connected_components(postings.join(least, "token").where("node != a").select("a", F.col("node").alias("b")))


def _compare(sets: list[np.ndarray], sizes: np.ndarray, nodes: np.ndarray, ask: np.ndarray, threshold: int) -> np.ndarray:
    """Edges (rows of two nodes) that connect each asking node with every similar one, without repeats inside a component."""
    known = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), known)
    tokens, which = np.unique(np.concatenate(sets), return_inverse=True)
    by = np.argsort(which, kind="stable")
    owner, begin = owner[by], np.concatenate([[0], np.cumsum(np.bincount(which, minlength=len(tokens)))])
    offset = np.concatenate([[0], np.cumsum(known)])
    edges, root = [], np.arange(len(sets))
    for i in np.flatnonzero(ask):
        own = which[offset[i]:offset[i + 1]]
        lengths = begin[own + 1] - begin[own]
        places = np.repeat(begin[own] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        common = np.bincount(owner[places], minlength=len(sets))
        similar = np.flatnonzero(100 * common >= threshold * (sizes + sizes[i] - common))
        for r in np.unique(root[similar]):
            if r != root[i]:
                edges.append((nodes[i], nodes[similar[root[similar] == r][0]]))
                root[root == r] = root[i]
    return np.array(edges, np.int64).reshape(-1, 2)


def _row_key() -> Column:
    """Tells rows apart that differ in id or text; equal rows share it."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def near_duplicates(docs: DataFrame, size: int = 5, threshold: int = 75) -> DataFrame:
    """Group ``docs`` (doc_id, text) by similarity: 100 * intersection >= threshold * union of shingles.

    Returns one row per input row: doc_id, n_shingles and component_id, the smallest doc_id
    that links lead to. Null texts and texts without words have no shingles and no links.
    Equal sets are linked, so repeated rows share a component. An empty table gives an
    empty result.
    """
    return _grouped(docs, size, threshold).select("doc_id", "n_shingles", "component_id")


def _shared_shingles(docs: DataFrame, size: int, buckets: int) -> DataFrame:
    """Nodes (key) and how many (n) of their shingles occur in other nodes too; copies of a node may count twice."""
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in pieces(batches, 2 * TEXTS):
            sets = {_node(s): s for s in shingle_sets(part["text"].tolist(), size)}
            keys = np.repeat(np.fromiter(sets, np.int64, len(sets)), [len(s) for s in sets.values()])
            hashes = np.concatenate(list(sets.values()))
            by, first, counts = repeated(hashes)
            yield answers(keys[by[np.repeat(counts > 1, counts)]], None, buckets)
            once = hashes[by[first]]
            yield questions(bucket_of(once, buckets), once.astype("<u4"), np.where(counts > 1, NOBODY, keys[by[first]]), buckets)

    def elsewhere(bucket: int, hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, None]:
        by, first, counts = repeated(hashes)
        several = np.minimum.reduceat(keys[by], first) != np.maximum.reduceat(keys[by], first)
        hit = np.zeros(len(hashes), bool)
        hit[by] = np.repeat(several, counts)
        return hit, None

    return meet(docs.select("text").mapInPandas(ask, PACKET), buckets, "<u4", elsewhere).select("key", "n")


def _ordered_sets(texts: DataFrame, size: int, threshold: int, buckets: int) -> DataFrame:
    """The sets of ``texts`` (node, text) without elements no other set has, and their prefixes under both orders."""
    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows(nodes: list[int], sets: list[np.ndarray]) -> pd.DataFrame:
            return pd.DataFrame({"key": nodes[:1], "nodes": [np.array(nodes, "<i8").tobytes()], "sizes": [np.array([len(s) for s in sets], "<i8").tobytes()],
                                 "hashes": [np.concatenate(sets).tobytes()]})
        for part in pieces(batches, TEXTS):
            nodes, sets, held = [], [], 0
            for node, found in zip(part["node"].tolist(), shingle_sets(part["text"].tolist(), size)):
                nodes.append(node), sets.append(found)
                held += len(found)
                if held > BLOCK_SHINGLES:
                    yield rows(nodes, sets)
                    nodes, sets, held = [], [], 0
            if nodes:
                yield rows(nodes, sets)

    stored = materialise(texts.mapInPandas(store, "key long, nodes binary, sizes binary, hashes binary"), "shingle-sets")

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, hashes in zip(batch["key"].tolist(), batch["hashes"]):
                once = np.unique(np.frombuffer(hashes, "<u8"))
                yield questions(bucket_of(once, buckets), once, np.full(len(once), key, np.int64), buckets)

    def frequency(bucket: int, hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        by, first, counts = repeated(hashes)
        often = np.zeros(len(hashes), np.int64)
        often[by] = np.repeat(counts, counts)
        return often > 1, in_first_order(hashes, often).view(np.int64)

    def order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for nodes, sizes, hashes, found in zip(batch["nodes"], batch["sizes"], batch["hashes"], batch["found"]):
                nodes, sizes, hashes = np.frombuffer(nodes, "<i8"), np.frombuffer(sizes, "<i8"), np.frombuffer(hashes, "<u8")
                by, first, counts = repeated(hashes)
                # Elements of this row alone go by their frequency in it, all others by the number of rows that have them.
                elements, often = np.zeros(len(hashes), np.uint64), np.repeat(counts, counts)
                elements[by] = np.where(often > 1, in_first_order(hashes[by], often), np.uint64(0))
                known = np.frombuffer(found or b"", "<u8")
                known = known[np.argsort(known & _HASH)]
                at = np.minimum(np.searchsorted(known & _HASH, hashes >> np.uint64(64 - CLASS_BITS)), max(len(known) - 1, 0))
                if len(known):
                    elements = np.where(known[at] & _HASH == hashes >> np.uint64(64 - CLASS_BITS), known[at], elements)
                rows = []
                for node, n, own in zip(nodes.tolist(), sizes.tolist(), np.split(elements, np.cumsum(sizes)[:-1])):
                    own = np.sort(own[own > 0])
                    prefix = len(own) + 1 - -(-threshold * n // 100)
                    if prefix > 0:
                        typical = float((own >> np.uint64(CLASS_BITS)).sum()) / n
                        second = own[np.argpartition(in_second_order(own), prefix - 1)[:prefix]] if prefix < len(own) else own
                        rows.append((node, n, typical, own.tobytes(), own[:prefix].view(np.int64), second.view(np.int64)))
                yield pd.DataFrame(rows, columns=["node", "n", "typical", "found", "first", "second"])

    often = meet(stored.select("key", "hashes").mapInPandas(ask, PACKET), buckets, "<u8", frequency).select("key", "found")
    return materialise(stored.join(often, "key", "left").select("nodes", "sizes", "hashes", "found").mapInPandas(
        order, "node long, n long, typical double, found binary, first array<long>, second array<long>"), "ordered-sets")


def _grouped(docs: DataFrame, size: int, threshold: int) -> DataFrame:
    """The rows of :func:`near_duplicates` with ``row``, their key, and ``kept``, true for one key of each component."""
    buckets = shuffle_partitions(docs)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", _row_key().alias("row"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in pieces(batches, TEXTS):
            sets = shingle_sets(part["text"].tolist(), size)
            yield part[["row", "id", "missing"]].assign(node=[_node(s) for s in sets], n_shingles=[len(s) for s in sets])

    # Missing ids travel as a flag, as pandas has no missing integers.
    numbered = docs.select("text", "row", F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("missing"))
    members = materialise(numbered.mapInPandas(describe, "row long, id long, missing boolean, node long, n_shingles long"), "shingle-nodes").select(
        "row", F.when(~F.col("missing"), F.col("id")).alias("doc_id"), "node", "n_shingles")

    shared = materialise(_shared_shingles(docs, size, buckets), "shared-shingles")
    nodes = members.where("n_shingles > 0").groupBy("node").agg(F.min("row").alias("row"), F.min("n_shingles").alias("n"))
    alive = materialise(nodes.join(shared.select(F.col("key").alias("node"), F.col("n").alias("shared")), "node").where(
        f"100 * shared >= {int(threshold)} * n").select("node", "row"), "alive")
    stored = _ordered_sets(likely_among(docs, "row", alive.select("row")).join(alive, "row").select("node", "text").dropDuplicates(["node"]), size, threshold, buckets)

    # Sets are large, so the groups are worked out without them.
    first = materialise(_share_element(stored.select("node", F.explode("first").alias("token"))).withColumnRenamed("component", "one"), "first-groups")
    within = stored.select("node", F.explode("second").alias("token")).join(first, "node").select("node", F.xxhash64("one", "token").alias("token"))
    second = _share_element(within).withColumnRenamed("component", "two")
    both = materialise(stored.select("node", "n", "typical").join(first, "node").join(second, "node"), "candidates")

    # Compare everything with the most typical node of its group, which goes to every part of a large group.
    leaders = both.groupBy("one", "two").agg(F.max(F.struct("typical", "node")).alias("top"), F.count("*").alias("nodes"), F.sum("n").alias("shingles")).where("nodes > 1")
    parts = F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int")
    led = both.join(leaders.select("one", "two", "shingles", F.col("top.node").alias("leader"), parts.alias("parts")), ["one", "two"])
    dealt = materialise(led.select("node", "leader", "one", "two", "n", "shingles", F.explode(F.when(
        F.col("node") == F.col("leader"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")))).alias("part")), "groups")

    def with_leader(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size, leading = 0, np.zeros(0, np.uint64)
        for batch in batches:
            similar = []
            for node, leader, n, found in zip(batch["node"].tolist(), batch["leader"].tolist(), batch["n"].tolist(), batch["found"]):
                own = np.frombuffer(found, np.uint64)
                if node == leader:   # the first row of each part
                    size, leading = n, own
                common = len(np.intersect1d(own, leading, assume_unique=True))
                similar.append(node == leader or 100 * common >= threshold * (n + size - common))
            yield batch[["node", "leader", "one", "two", "n", "shingles"]].assign(similar=similar)[(batch["node"] != batch["leader"]) | (batch["part"] == 0)]

    met = materialise(dealt.join(stored.select("node", "found"), "node").repartition(buckets, "one", "two", "part").sortWithinPartitions(
        "one", "two", "part", F.col("node") != F.col("leader")).mapInPandas(
        with_leader, "node long, leader long, one long, two long, n long, shingles long, similar boolean"), "compared")
    links = met.where("similar").select(F.col("node").alias("a"), F.col("leader").alias("b"))

    # The others ask all nodes of their group. Both sides are dealt into blocks of bounded size.
    left = materialise(met.where("not similar").groupBy("one", "two").agg(F.sum("n").alias("asking"), F.max("shingles").alias("shingles")).select(
        "one", "two", F.ceil(F.col("asking") / BLOCK_SHINGLES).cast("int").alias("rows"), F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int").alias("columns")), "left")
    asking = met.select("node", F.col("similar"))
    open_nodes = materialise(both.select("one", "two", "node", "n").join(left, ["one", "two"]).join(asking, "node").join(stored.select("node", "found"), "node"), "open")
    deal = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    blocks = (open_nodes.where("not similar").select("one", "two", "node", "n", "found", F.lit(True).alias("ask"), deal("rows").alias("r"), every("columns").alias("c"))
              .unionByName(open_nodes.select("one", "two", "node", "n", "found", F.lit(False).alias("ask"), deal("columns").alias("c"), every("rows").alias("r"))))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        found = [np.frombuffer(x, np.uint64) for x in block["found"]]
        edges = _compare(found, block["n"].to_numpy(np.int64), block["node"].to_numpy(np.int64), block["ask"].to_numpy(bool), threshold)
        return pd.DataFrame({"a": edges[:, 0], "b": edges[:, 1]})

    more = blocks.groupBy("one", "two", "r", "c").applyInPandas(compare, "a long, b long")
    final = materialise(connected_components(links.unionByName(more)), "components")
    # The row with the smallest doc_id of each component, and then of each node.
    named = members.where("n_shingles > 0").groupBy("node").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("least")).join(final, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    named = materialise(named, "named")
    least = materialise(named.groupBy("component").agg(F.min("least").alias("least")), "least")
    nodes = materialise(named.drop("least").join(least, "component").select("node", F.col("least.doc_id").alias("component_id"), F.col("least.row").alias("first")), "labels")
    return members.join(nodes, "node", "left").select(
        "row", ((F.col("n_shingles") == 0) | (F.col("row") == F.col("first"))).alias("kept"), "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"),
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, threshold: int = 75) -> DataFrame:
    """One row of each group of similar ``docs``, that with the smallest doc_id, with all columns.

    Documents without words stay. Of rows with equal id and text, one stays.
    """
    kept = _grouped(docs, size, threshold).where("kept").select(F.col("row").alias("_row")).distinct()
    packed = docs.select(F.struct("*").alias("doc"), _row_key().alias("_row"))
    return packed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select("doc.*")
