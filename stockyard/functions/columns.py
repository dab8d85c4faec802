"""Small column helpers built only from ``pyspark.sql.functions``."""
from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar date of a zoned timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / MICROS_PER_DAY).cast("int"))


def month_key(c) -> Column:
    """'YYYY-MM' of a date or zone-less timestamp."""
    return F.date_format(col(c), "yyyy-MM")


def digits_only(c) -> Column:
    """True when a string value is one or more ASCII digits (an id written as text)."""
    return F.coalesce(col(c).rlike("^[0-9]+$"), F.lit(False))


def as_id(c) -> Column:
    """A text id as bigint when it is digits only, else NULL."""
    return F.when(digits_only(c), col(c).try_cast("bigint"))


def padded(n, width: int) -> Column:
    """Zero-pad an integer to at least ``width`` digits; longer numbers are never cut."""
    return F.format_string(f"%0{width}d", col(n))


def contains_like(search: str, *cols) -> Column:
    """``col ILIKE '%search%'`` for any of ``cols``; '%' and '_' in ``search`` are wildcards, a backslash is not."""
    pattern = "%" + search.replace("\\", "\\\\") + "%"
    cond = None
    for c in cols:
        term = F.coalesce(col(c).ilike(pattern), F.lit(False))
        cond = term if cond is None else (cond | term)
    return cond


def to_utc_datetime(value) -> dt.datetime:
    """Parse a parameter (datetime or ISO text) into a zone-aware UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def ts_literal(value) -> Column:
    """A zoned timestamp literal for a UTC parameter, independent of the session zone."""
    v = to_utc_datetime(value)
    micros = int((v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal with the parameter's wall-clock value."""
    v = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value).replace("Z", ""))
    return F.lit(v.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
