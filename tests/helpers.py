"""Build small domain tables from Python rows for hand-written cases."""
from __future__ import annotations

import datetime as dt
import json

from stockyard.schemas import ALL_TABLES
from stockyard.sources.tables import Tables

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC timestamp from 'YYYY-MM-DD HH:MM[:SS]'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def ntz(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def frame(spark, name, rows):
    schema = ALL_TABLES[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark, **rows) -> Tables:
    """A Tables view where every named table holds the given rows and the rest are empty."""
    return Tables(spark, None, overrides={k: frame(spark, k, v) for k, v in rows.items()})


def command(cid, seq, when, action, request_id=None, payload=None, raw=None, actor=None):
    """One command_log row; ``payload`` is serialised as JSON unless ``raw`` text is given."""
    return {"command_id": cid, "seq": seq, "ts": ts(when), "action": action, "request_id": request_id,
            "actor_id": actor, "payload": raw if raw is not None else (None if payload is None else json.dumps(payload))}


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}
