"""Intake of the command log: de-duplication, payload parsing and ordering.

The log is append-only and may re-deliver a command (an exact copy with the same
``command_id``) or deliver it late (``ts`` earlier than rows before it). Jobs apply
commands in ``(ts, seq)`` order, never in arrival order. Payloads are JSON text; they
are parsed once into a VARIANT and fields are read with typed ``try_variant_get``
calls, so a truncated payload or a field of an unexpected type yields NULL instead
of failing the job.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.schemas import ACTIONS


def is_json_object(payload="payload", parsed="pv") -> Column:
    """True when the payload text parses and is a JSON object ('{}' included)."""
    return F.coalesce(F.col(parsed).isNotNull() & F.col(payload).rlike(r"^\s*\{"), F.lit(False))


def field(path: str, typ: str = "string", parsed: str = "pv") -> Column:
    """Typed value at a JSON path of the parsed payload; NULL when absent or not castable."""
    return F.try_variant_get(F.col(parsed), path, typ)


def json_text(path: str, parsed: str = "pv") -> Column:
    """The JSON text of the value at ``path`` (objects and arrays as compact JSON)."""
    return F.to_json(F.try_variant_get(F.col(parsed), path, "variant"))


def parse_payload(df: DataFrame) -> DataFrame:
    """Add ``pv`` (parsed payload) and ``is_object`` to a command DataFrame."""
    return (df.withColumn("pv", F.try_parse_json(F.col("payload")))
              .withColumn("is_object", is_json_object()))


def distinct_commands(command_log, actions=None) -> DataFrame:
    """Commands of the given actions, one row per ``command_id``.

    ``command_log`` is a DataFrame or a table set. The action filter is pushed into
    the scan. Re-deliveries are exact copies of the whole row, so a full-row
    ``distinct`` keeps one per command id; unlike keeping the first row per id, it
    runs as a hash aggregate (no sort). A table set whose log is known to be
    distinct already skips that shuffle.
    """
    already = getattr(command_log, "commands_distinct", False)
    df = command_log.command_log if hasattr(command_log, "commands_distinct") else command_log
    if actions is not None:
        df = df.filter(F.col("action").isin(list(actions)))
    if already:
        return df
    if getattr(command_log, "write_commands_once", False):
        return command_log.written_commands(tuple(sorted(actions or ())), df.distinct())
    return df.distinct()


def commands(command_log, actions, objects_only: bool = True) -> DataFrame:
    """Distinct, parsed commands of ``actions``; by default only JSON-object payloads.

    ``command_log`` is a DataFrame or a table set (see :func:`distinct_commands`).
    """
    df = parse_payload(distinct_commands(command_log, actions))
    if objects_only:
        df = df.filter(F.col("is_object"))
    return df


def order_key() -> Column:
    """The application order of commands: ``(ts, seq)``."""
    return F.struct(F.col("ts"), F.col("seq"))


def classify(df: DataFrame) -> DataFrame:
    """Status of each command: 'unknown_action', 'bad_payload' or 'ok'."""
    return df.withColumn(
        "status",
        F.when(~F.col("action").isin(ACTIONS), F.lit("unknown_action"))
         .when(~is_json_object(), F.lit("bad_payload"))
         .otherwise(F.lit("ok")))


def is_integer(path: str, parsed: str = "pv") -> Column:
    """True when the JSON value at ``path`` is an integral number (not text, not a fraction)."""
    kind = F.schema_of_variant(F.try_variant_get(F.col(parsed), path, "variant"))
    return F.coalesce(kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\(\d+,0\))$"), F.lit(False))


def json_kind(path: str, parsed: str = "pv") -> Column:
    """The JSON type name of the value at ``path`` ('STRING', 'BIGINT', 'OBJECT<...>', ...)."""
    return F.schema_of_variant(F.try_variant_get(F.col(parsed), path, "variant"))


def id_field(path: str, parsed: str = "pv") -> Column:
    """An id given as a JSON number or as digit-only text, as bigint; otherwise NULL."""
    text = F.try_variant_get(F.col(parsed), path, "string")
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint"))
