"""Column expressions for feed times, delays and leg progress.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call into Python.
"""

from __future__ import annotations

import time

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted feed time: date 'T' time, optional fraction, then 'Z' or a +HH:MM / -HH:MM offset.
ISO_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_to_epoch(c: Column | str) -> Column:
    """ISO-8601 feed time -> whole epoch seconds (``bigint``).

    The fraction is dropped and the zone ('Z' or an offset) is honoured, so the
    result does not depend on the session time zone. Anything else - a missing
    value, a space instead of 'T', no zone, garbage or an impossible date - is
    NULL rather than an error.

    The pattern check admits only the accepted form; Spark's own string-to-
    timestamp cast (a hand-written parser, about twice as fast as a formatter
    pattern) then reads it, and an impossible date or offset becomes NULL.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_TIME_PATTERN), F.unix_seconds(c.try_cast("timestamp"))).cast("bigint")


def departure_delay(expected_s: Column | str, aimed_s: Column | str) -> Column:
    """Expected minus aimed departure in seconds; negative when early, NULL if either is NULL."""
    return (_col(expected_s) - _col(aimed_s)).cast("bigint")


def _two_digits(x: Column) -> Column:
    return F.lpad(x.cast("string"), 2, "0")


def utc_text(ts: Column | str) -> Column:
    """Timestamp -> ``'yyyy-MM-dd HH:mm:ss'`` in UTC, whatever the session time zone."""
    return epoch_utc_text(F.unix_seconds(_col(ts)))


def epoch_utc_text(secs: Column) -> Column:
    """Epoch seconds -> ``'yyyy-MM-dd HH:mm:ss'`` in UTC.

    Works on whole epoch seconds and a calendar date, which carry no zone, instead
    of ``date_format``, which renders in the session zone.
    """
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    in_day = F.pmod(secs, F.lit(86400))
    return F.concat(day.cast("string"), F.lit(" "),
                    _two_digits(F.floor(in_day / 3600)), F.lit(":"),
                    _two_digits(F.floor(F.pmod(in_day, F.lit(3600)) / 60)), F.lit(":"),
                    _two_digits(F.pmod(in_day, F.lit(60))))


def as_of_epoch(as_of_s: int | None = None) -> int:
    """The query instant in epoch seconds: the given one, or now.

    Resolved once on the driver so that every filter and action of a report sees
    the same instant.
    """
    return int(time.time()) if as_of_s is None else int(as_of_s)


def leg_progress(as_of_s: Column | str, dep_s: Column | str, arr_s: Column | str) -> Column:
    """Share of a leg elapsed, in percent: ``100 * (now - dep) / (arr - dep)``.

    Real division, neither rounded nor clamped; NULL when the leg has no length.
    """
    num = (F.lit(100) * (_col(as_of_s) - _col(dep_s))).cast("double")
    den = (_col(arr_s) - _col(dep_s)).cast("double")
    return F.try_divide(num, den)
