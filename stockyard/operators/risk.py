"""Damage risk: the chance each unit is reported damaged at its next return.

Trained on past completion results: every result names a unit (and so its model)
and a condition. The score is an empirical-Bayes rate in two levels: each model's
damage rate is shrunk toward the overall rate, and each unit's rate toward its
model's. How strongly each level shrinks is estimated from the data (method of
moments for a beta-binomial): when rates differ between models (or between units
of a model) no more than chance explains, that level collapses onto its parent.
Everything is grouped counts joined back plus two one-row aggregates, so the work
scales with the number of results.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions.commands import commands
from stockyard.sources.tables import Tables

NO_SPREAD = 1e12  # prior strength used when a level shows no real spread


def inspection_results(t: Tables) -> DataFrame:
    """One row per (complete command, unit): the unit's first result in that command."""
    res_t = "array<struct<unit_id:string,equipment_id:string,condition:string>>"
    cmds = commands(t, ["complete"]).select(
        "command_id", "ts", "seq",
        F.posexplode(F.try_variant_get(F.col("pv"), "$.results", res_t)).alias("pos", "r"))
    rows = cmds.select("command_id", "ts", "seq", "pos",
                       F.when(F.col("r.unit_id").rlike("^[0-9]+$"), F.col("r.unit_id").cast("bigint")).alias("unit_id"),
                       F.col("r.condition").alias("condition"))
    return (rows.filter(F.col("unit_id").isNotNull() & F.col("condition").isNotNull())
            .groupBy("command_id", "unit_id")
            .agg(F.min_by("condition", "pos").alias("condition"), F.first("ts").alias("ts")))


def _strength(groups: DataFrame, parent_rate: str) -> float:
    """Beta prior strength for groups (n, d) around ``parent_rate`` (a column).

    With S = sum n (p - parent)^2 and its expectation under no spread
    E = sum parent (1 - parent) (1 - n / n_parent), the between-group variance is
    (S - E) / (N - sum n^2 / n_parent); the strength is p(1-p) / variance - 1.
    """
    g = groups.withColumn("p", F.col("d") / F.col("n"))
    row = g.agg(
        F.sum(F.col("n") * (F.col("p") - F.col(parent_rate)) ** 2).alias("s"),
        F.sum(F.col(parent_rate) * (1 - F.col(parent_rate)) * (1 - F.col("n") / F.col("n_parent"))).alias("e"),
        F.sum("n").alias("total"), F.sum(F.col("n") ** 2 / F.col("n_parent")).alias("q"),
        (F.sum("d") / F.sum("n")).alias("pbar")).collect()[0]
    if row.total is None or row.total - row.q <= 0:
        return NO_SPREAD
    spread = (row.s - row.e) / (row.total - row.q)
    if spread <= 0:
        return NO_SPREAD
    return max(row.pbar * (1 - row.pbar) / spread - 1, 0.0)


def damage_risk(results: DataFrame, units: DataFrame) -> DataFrame:
    """Score every unit in ``units`` from ``results`` (unit_id, condition)."""
    unit_model = units.select(F.col("id").alias("unit_id"), "equipment_id")
    r = (results.join(unit_model, "unit_id")
         .withColumn("damaged", (F.col("condition") == "damaged").cast("int")))
    totals = r.agg(F.count("*").alias("n"), F.sum("damaged").alias("d")).collect()[0]
    overall = (totals.d or 0) / totals.n if totals.n else 0.0
    per_model = r.groupBy("equipment_id").agg(F.count("*").alias("n"), F.sum("damaged").alias("d"))
    k_model = _strength(per_model.withColumn("parent", F.lit(overall)).withColumn("n_parent", F.lit(totals.n or 1)),
                        "parent")
    per_model = per_model.withColumn("model_rate", (F.col("d") + k_model * overall) / (F.col("n") + k_model))
    per_unit = r.groupBy("unit_id", "equipment_id").agg(F.count("*").alias("n"), F.sum("damaged").alias("d"))
    raw_model = per_model.select("equipment_id", (F.col("d") / F.col("n")).alias("parent"),
                                 F.col("n").alias("n_parent"))
    k_unit = _strength(per_unit.join(raw_model, "equipment_id"), "parent")
    pm = per_model.select("equipment_id", F.col("n").alias("model_returns"), F.col("d").alias("model_damaged"),
                          "model_rate")
    pu = per_unit.select("unit_id", F.col("n").alias("returns"), F.col("d").alias("damaged"))
    base = F.coalesce(F.col("model_rate"), F.lit(overall))
    return (unit_model.join(pu, "unit_id", "left").join(pm, "equipment_id", "left")
            .select("unit_id", "equipment_id",
                    F.coalesce("returns", F.lit(0)).cast("bigint").alias("returns"),
                    F.coalesce("damaged", F.lit(0)).cast("bigint").alias("damaged"),
                    F.coalesce("model_returns", F.lit(0)).cast("bigint").alias("model_returns"),
                    F.coalesce("model_damaged", F.lit(0)).cast("bigint").alias("model_damaged"),
                    # With no weight on the model and no returns of its own, a unit has its model's rate.
                    F.coalesce(F.try_divide(F.coalesce("damaged", F.lit(0)) + k_unit * base,
                                            F.coalesce("returns", F.lit(0)) + k_unit), base).alias("risk")))


def return_damage_risk(t: Tables) -> DataFrame:
    """Damage risk of every unit, trained on all completion results in the log."""
    return damage_risk(inspection_results(t), t.equipment_units)
