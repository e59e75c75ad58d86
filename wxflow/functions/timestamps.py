"""ISO 8601 text to instants and back, and calendar boundaries, all in UTC."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted report time shape: date, 'T', time, an optional fraction of
# 1 to 6 digits, then 'Z' or a +HH:MM / -HH:MM offset. Spark's cast alone would
# also take bare years or dates, which the loader must reject. \z, unlike $,
# does not overlook a line break at the end.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)


def parse_iso_instant(text: Column) -> Column:
    """ISO 8601 text with an offset to a UTC instant; NULL if malformed.

    Impossible dates and times (a 30th of February, hour 24, second 60) give
    NULL through ``try_cast``.
    """
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def format_iso_instant(ts: Column) -> Column:
    """Instant to 'YYYY-MM-DDTHH:MM:SS+00:00', with '.ffffff' only when the
    microseconds are not zero. Relies on the session time zone being UTC."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.when(
        F.unix_micros(ts) % 1000000 != 0, F.concat(F.lit("."), F.date_format(ts, "SSSSSS"))
    ).otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(base, frac, F.lit("+00:00")))


def week_start(ts: Column) -> Column:
    """Monday 00:00 UTC of the week holding ``ts``."""
    return F.date_trunc("week", ts)


def utc_instant(value) -> _dt.datetime:
    """Normalise a user-supplied instant (datetime or ISO text) to aware UTC."""
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = _dt.datetime.fromisoformat(text)
    if not isinstance(value, _dt.datetime):
        raise TypeError(f"not an instant: {value!r}")
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def instant_literal(value) -> Column:
    """A timestamp literal for a user-supplied instant."""
    return F.lit(utc_instant(value)).cast("timestamp")


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later``, microseconds included."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 3.6e9


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later``, microseconds included."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1e6
