"""Time column expressions.  All arithmetic is on UTC microseconds.

Day boundaries are computed from ``unix_micros`` so they do not depend on
the session time zone; text rendering assumes the UTC session that
:func:`snapseries.session.prepare` sets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Snapshot file names start with the UTC snapshot time in this form.
STAMP_PATTERN = "yyyy-MM-dd_HHmmss"
STAMP_LENGTH = 17


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_multiple(x: Column, w: Column) -> Column:
    """Largest multiple of ``w`` not above ``x`` (exact integer arithmetic)."""
    return x - F.pmod(x, w)


def utc_midnight(c) -> Column:
    """The UTC midnight at or before an instant (daily bins are [start, end))."""
    us = F.unix_micros(_col(c))
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_DAY)))


def whole_second(c) -> Column:
    """Cut an instant down to the whole second, as counters are stored."""
    us = F.unix_micros(_col(c))
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_SECOND)))


def end_anchored_label(t, hi, width_us) -> Column:
    """Label of a right-closed bin ``(label - w, label]`` anchored on ``hi``.

    ``label = hi - floor((hi - t) / w) * w``; every ``t <= hi``.
    """
    hi_us = F.unix_micros(_col(hi))
    d = hi_us - F.unix_micros(_col(t))
    return F.timestamp_micros(hi_us - _floor_multiple(d, _col(width_us)))


def bin_width_hours(lo, hi, points: int = 100) -> Column:
    """Whole hours from ``lo`` to ``hi`` divided by ``points``, rounded down, at least 1."""
    span = F.unix_micros(_col(hi)) - F.unix_micros(_col(lo))
    hours = _floor_multiple(span, F.lit(MICROS_PER_HOUR)) / F.lit(MICROS_PER_HOUR)
    width = _floor_multiple(hours.cast("long"), F.lit(points)) / F.lit(points)
    return F.greatest(F.lit(1).cast("long"), width.cast("long"))


def parse_stamp(text) -> Column:
    """Parse a ``yyyy-MM-dd_HHmmss`` file stamp as UTC; null when invalid."""
    t = _col(text)
    return F.when(
        t.rlike(r"^\d{4}-\d{2}-\d{2}_\d{6}$"),
        F.try_to_timestamp(t, F.lit(STAMP_PATTERN)),
    )


def iso_utc(c) -> Column:
    """ISO 8601 text of an instant in UTC, e.g. ``2024-03-01T00:00:00Z``."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def format_forms(c) -> dict[str, Column]:
    """The date, file-stamp, minute and CSV text forms of an instant (UTC)."""
    t = _col(c)
    return {
        "date_text": F.date_format(t, "yyyy-MM-dd"),
        "stamp_text": F.date_format(t, STAMP_PATTERN),
        "minute_text": F.date_format(t, "yyyy-MM-dd HH:mm"),
        # Offsets are written as +00:00; the XXX pattern would print Z.
        "csv_text": F.date_format(t, "yyyy-MM-dd HH:mm:ssxxx"),
    }
