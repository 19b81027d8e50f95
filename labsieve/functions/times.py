"""Time helpers that mean UTC whatever the session time zone is."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_HAS_ZONE = re.compile(r"(Z|[+-]\d\d:?\d\d)$")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp (not the session-local date)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_instant(text: str) -> Column:
    """A timestamp literal read as UTC when the text names no zone."""
    t = text.strip()
    return F.lit(t if _HAS_ZONE.search(t) else t + "Z").cast("timestamp")
