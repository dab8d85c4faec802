"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source should appear ``target / source size`` times, a fraction. Whole
copies are taken outright; the fractional rests are rounded in pairs: two documents
exchange words at random, each keeping its expected number of copies, until one of the two
has a whole number. The other one goes on to the next pair. Documents are paired within
blocks of at most about 256, the one rest of each block goes up a level, and so on, so the
tree has a few levels for any corpus. The last rest of a source goes to the nearer whole
number, and a few documents of the last block change sides to make up for that, so a
source's words end up within about one small document of their target.

Sizes are words (runs of anything but white space); a null text has none. A null source is
a source of its own, last in order. Documents without words are never taken. Results depend
on ids, sizes and the seed only, so reruns agree; only rows that share a doc_id, or have
none, are told apart by their place in the input. An empty table gives an empty result.
"""
from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.tables import materialise

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 256
ID = "struct<doc_id:bigint,tie:bigint,row:bigint>"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Words to take per source: source, source_size, target, n (documents with words).

    Sources in code point order (null last) get ``weights`` in turn and share the words of
    all of them. None takes more than ``most`` times its size; the excess goes to the others
    by weight until none is above. Sources fill up in ascending order of
    ``most * size / weight``, so one pass in that order finds which of them are full.
    One row per source is sorted in one place.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.expr(f"int((rank - 1) % {len(weights)} + 1)"))
    per_source = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.when(F.col("size") > 0, 1)).alias("n"))
                  .withColumn("rank", F.row_number().over(by_name)).withColumn("weight", weight)
                  .withColumn("cap", F.col("source_size") * most).withColumn("fills_at", F.col("cap") / F.col("weight")))
    fill = Window.orderBy("fills_at", "rank")
    before, everything = fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    leveled = per_source.withColumn("level", level).withColumn("open", F.col("level") < F.col("fills_at"))
    # The water level is that of the first source that does not fill up.
    final = F.min(F.when(F.col("open"), F.struct("fills_at", "rank", "level"))).over(everything)["level"]
    return leveled.withColumn("final", final).select(
        "source", "source_size", "n",
        F.when(F.col("final").isNull() | (F.col("fills_at") <= F.col("final")), F.col("cap").cast("double"))
        .otherwise(F.col("final") * F.col("weight")).alias("target"))


def _luck(row: Column) -> list[Column]:
    """What a row's luck depends on; ``tie`` is null, and so without effect, where the doc_id is unique."""
    return [row["doc_id"], row["tie"]]


def _settle(rests: Column, seed: int) -> Column:
    """Fold an array of rests (key, id, size, share) into ``done`` (id, size, extra) and one ``left``."""
    left = F.element_at(rests, 1)
    done = F.expr(f"cast(array() as array<struct<id:{ID},size:bigint,extra:int>>)")

    def pair(state: Column, b: Column) -> Column:
        a = state["left"]
        up = F.least(a["size"] * (1 - a["share"]), b["size"] * b["share"])      # words b can give to a
        down = F.least(a["size"] * a["share"], b["size"] * (1 - b["share"]))    # words a can give to b
        luck = F.pmod(F.xxhash64(F.lit(seed), *_luck(a["id"]), *_luck(b["id"])), F.lit(1 << 30)) / float(1 << 30)
        gain = luck * (up + down) < down
        a_full, b_empty = up >= a["size"] * (1 - a["share"]), up >= b["size"] * b["share"]
        a_empty, b_full = down >= a["size"] * a["share"], down >= b["size"] * (1 - b["share"])
        new_a = F.when(gain, F.when(a_full, 1.0).otherwise(a["share"] + up / a["size"])).otherwise(
            F.when(a_empty, 0.0).otherwise(a["share"] - down / a["size"]))
        new_b = F.when(gain, F.when(b_empty, 0.0).otherwise(b["share"] - up / b["size"])).otherwise(
            F.when(b_full, 1.0).otherwise(b["share"] + down / b["size"]))
        rest = lambda x, share: F.struct(x["key"].alias("key"), x["id"].alias("id"), x["size"].alias("size"), share.alias("share"))
        settled = lambda x, share: F.array(F.struct(x["id"].alias("id"), x["size"].alias("size"), share.cast("int").alias("extra")))
        a_whole = F.when(gain, a_full).otherwise(a_empty)
        return F.struct(F.when(a_whole, rest(b, new_b)).otherwise(rest(a, new_a)).alias("left"),
                        F.concat(state["done"], F.when(a_whole, settled(a, new_a)).otherwise(settled(b, new_b))).alias("done"))

    return F.aggregate(F.slice(rests, F.lit(2), F.size(rests)), F.struct(left.alias("left"), done.alias("done")), pair)


def _finish(state: Column) -> Column:
    """All documents of a last block, settled: its rest rounded, the words so lost or won made up for."""
    left = state["left"]
    extra = F.round(left["share"]).cast("int")
    missing = left["size"] * (left["share"] - extra)
    change = lambda d: F.when(d["extra"] == 0, d["size"]).otherwise(-d["size"])

    def swap(acc: Column, d: Column) -> Column:
        better = F.abs(acc["missing"] - change(d)) < F.abs(acc["missing"])
        now = F.struct(d["id"].alias("id"), d["size"].alias("size"), F.when(better, 1 - d["extra"]).otherwise(d["extra"]).alias("extra"))
        return F.struct(F.when(better, acc["missing"] - change(d)).otherwise(acc["missing"]).alias("missing"), F.concat(acc["done"], F.array(now)).alias("done"))

    by_size = F.transform(state["done"], lambda d: F.struct(d["size"].alias("size"), d["id"].alias("id"), d["extra"].alias("extra")))
    largest_first = F.sort_array(by_size, asc=False)
    last = F.array(F.struct(left["id"].alias("id"), left["size"].alias("size"), extra.alias("extra")))
    return F.aggregate(largest_first, F.struct(missing.alias("missing"), last.alias("done")), swap)["done"]


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 17) -> DataFrame:
    """How many copies of each of ``docs`` (doc_id, text, source) the mix takes.

    Returns one row per input row: doc_id, size, source_size, target, copies, taken.
    """
    return _mixed(docs.withColumn("_row", F.monotonically_increasing_id()), weights, most, seed).drop("row")


def _mixed(docs: DataFrame, weights: tuple[int, ...], most: int, seed: int) -> DataFrame:
    """The rows of :func:`mix_sources` with ``row``, the row's number ``_row`` in ``docs``."""
    sizes = materialise(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("_row").alias("row"), "source",
                                    F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    sources = materialise(source_targets(sizes, weights, most).withColumn("source_no", F.xxhash64("source", F.col("source").isNull()))
                          .withColumn("levels", F.ceil(F.greatest(F.log(F.col("n")) / math.log(BLOCK), F.lit(0.001))).cast("int"))
                          .withColumn("fan", F.greatest(F.lit(2), F.ceil(F.pow(F.col("n"), 1 / F.col("levels"))))), "mix-sources")
    repeated = materialise(sizes.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("_id"), F.lit(True).alias("shared")), "mix-repeated")
    sizes = sizes.join(repeated, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        F.struct("doc_id", F.when(F.col("shared"), F.col("row")).alias("tie"), "row").alias("id"), "source", "size")
    s = sources.withColumnRenamed("source", "_source")
    ratio = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    joined = (sizes.join(s, sizes["source"].eqNullSafe(s["_source"])).withColumn("ratio", ratio)
              .withColumn("whole", F.floor("ratio").cast("int")).withColumn("share", F.col("ratio") - F.col("whole")))
    settled = [joined.where("share = 0").select("source_no", "id", "size", F.lit(0).alias("extra"))]
    rests = joined.where("share > 0").select("source_no", "n", "fan", "id", "size", "share")
    for level in range(sources.agg(F.max("levels")).first()[0] or 0):
        blocks = F.ceil(F.col("n") / F.col("fan"))
        key = F.xxhash64(F.lit(seed + level), *_luck(F.col("id")))
        grouped = (rests.withColumn("key", key).withColumn("block", F.pmod(F.shiftright("key", 20), blocks))
                   .groupBy("source_no", "block", blocks.alias("n"), "fan")
                   .agg(F.sort_array(F.collect_list(F.struct("key", "id", "size", "share"))).alias("rests")))
        folded = materialise(grouped.select("source_no", "n", "fan", _settle(F.col("rests"), seed + level).alias("x")), "mix-level")
        done = F.when(F.col("n") > 1, F.col("x.done")).otherwise(_finish(F.col("x")))
        settled.append(folded.select("source_no", F.explode(done).alias("d")).select("source_no", "d.*"))
        rests = folded.where("n > 1").select("source_no", "n", "fan", "x.left.id", "x.left.size", "x.left.share")
    decided = settled[0]
    for x in settled[1:]:
        decided = decided.unionByName(x)
    copies = (F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0) + F.col("extra")).cast("int")
    return (decided.join(sources, "source_no").withColumn("copies", copies)
            .select("id.doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), "id.row"))


def take_mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 17) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as it has copies, with all its columns."""
    # Written with their numbers, which then stay the same in both uses.
    numbered = materialise(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("_row")), "mix-documents")
    copies = _mixed(numbered.select("doc.doc_id", "doc.text", "doc.source", "_row"), weights, most, seed).where("copies > 0").select(F.col("row").alias("_row"), "copies")
    return numbered.join(copies, "_row").select("doc", F.explode(F.expr("array_repeat(0, copies)"))).select("doc.*")
