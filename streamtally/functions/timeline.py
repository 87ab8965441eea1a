"""Interval arithmetic on instants, independent of the session time zone.

Batch numbers, window bounds and origins are all computed on epoch
microseconds, so a job gives the same answer whatever
``spark.sql.session.timeZone`` the cluster runs with.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def utc_micros(text: str) -> int:
    """Epoch microseconds of a ``yyyy-MM-dd HH:mm:ss`` text read as UTC."""
    dt = datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    return int(dt.timestamp()) * MICROS


def interval_index(ts: Column | str, origin_us: int, interval_s: int) -> Column:
    """0-based number of the ``interval_s`` slot holding ``ts``, counted from ``origin_us``.

    Slots are half-open, ``[origin + k*interval, origin + (k+1)*interval)``; instants
    before the origin get negative numbers (floor, not truncation).
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    step = interval_s * MICROS
    delta = F.unix_micros(col) - F.lit(origin_us)
    # Integer floor division: exact for any 64-bit offset.
    return ((delta - F.pmod(delta, F.lit(step))) / F.lit(step)).cast("long")


def slot_start(index: Column | str, origin_us: int, interval_s: int) -> Column:
    """Instant at which slot ``index`` begins."""
    col = F.col(index) if isinstance(index, str) else index
    return F.timestamp_micros(F.lit(origin_us) + col * F.lit(interval_s * MICROS))
