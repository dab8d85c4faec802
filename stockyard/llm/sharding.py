"""Shard documents through fixed virtual slots.

A record's id hashes to one of a fixed number of slots for good. A small map, stored in
versions, says which shard holds each slot. Rebalancing adds up the bytes of every slot and
writes a new version of the map in which as few slots as possible have moved, so only the
records of moved slots have to be copied.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.llm.tables import materialise
from stockyard.session import scratch_path

SLOTS = 4096


def rebalance(shard_of: list[int], loads: list[int], shards: int) -> list[int]:
    """Edit a slot map so that all ``shards`` carry nearly the same load.

    Again and again the fullest shard hands the emptiest one the slot whose load is nearest
    to half their difference, until no slot of it would narrow the gap. Works on the slots
    alone, never on records. Slots of shards beyond ``shards`` are dealt out first.
    """
    result = [s if s < shards else slot % shards for slot, s in enumerate(shard_of)]
    total, held = [0] * shards, [set() for _ in range(shards)]
    for slot, shard in enumerate(result):
        total[shard] += loads[slot]
        held[shard].add(slot)
    while True:
        full, empty = max(range(shards), key=total.__getitem__), min(range(shards), key=total.__getitem__)
        gap = total[full] - total[empty]
        slot = min((s for s in held[full] if 0 < loads[s] < gap), key=lambda s: (abs(2 * loads[s] - gap), s), default=None)
        if slot is None:
            return result
        held[full].remove(slot)
        held[empty].add(slot)
        total[full] -= loads[slot]
        total[empty] += loads[slot]
        result[slot] = empty


class SlotMap:
    """Versions of a slot-to-shard map in a folder on shared storage; old versions stay readable."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def save(self, version: int, shard_of: list[int]) -> None:
        rows = [(slot, shard) for slot, shard in enumerate(shard_of)]
        self.spark.createDataFrame(rows, "virtual_slot int, shard int").coalesce(1).write.parquet(f"{self.path}/version={version}")

    def load(self, version: int) -> list[int]:
        table = self.spark.read.parquet(f"{self.path}/version={version}")
        return [r["shard"] for r in table.orderBy("virtual_slot").collect()]


def shard_documents(docs: DataFrame, shards: int = 16, slots: int = SLOTS, slot_map: SlotMap | None = None, version: int = 0) -> DataFrame:
    """Place every row of ``docs`` (doc_id, text) so that shards hold nearly the same bytes.

    Version ``version`` of ``slot_map`` is edited and saved as the next one; without a map
    the first version deals the slots out in turn. Returns one row per input row: doc_id,
    size (UTF-8 bytes and one for the end; a null text has none), text_crc32, virtual_slot,
    shard and place, a gapless number from 0 inside the shard. Rows with the same doc_id
    share a shard. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = materialise(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                                   F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("virtual_slot")), "slots")
    if slot_map is None:
        slot_map = SlotMap(spark, scratch_path(spark, "slot-map"))
        slot_map.save(version, [slot % shards for slot in range(slots)])
    # At most one row per slot, a fixed number.
    loads, counts = [0] * slots, [0] * slots
    for r in rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect():
        loads[r["virtual_slot"]], counts[r["virtual_slot"]] = r["bytes"], r["n"]
    shard_of = rebalance(slot_map.load(version), loads, shards)
    slot_map.save(version + 1, shard_of)
    first, begin = [], [0] * shards
    for slot, shard in enumerate(shard_of):
        first.append((slot, shard, begin[shard]))
        begin[shard] += counts[slot]
    placed = F.broadcast(spark.createDataFrame(first, "virtual_slot int, shard int, first long"))
    number = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")) - 1
    return (rows.withColumn("number", number).join(placed, "virtual_slot")
            .select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("first") + F.col("number")).alias("place")))
