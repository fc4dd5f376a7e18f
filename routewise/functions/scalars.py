"""Scalar Column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Route ids above this offset are direction 2 of segment ``route_id - offset``.
DIRECTION_OFFSET = 200

# Time zone of the polling service's wall clock, used where local time is published.
LOCAL_ZONE = "Asia/Jerusalem"

# A decimal number as typed in the metadata: optional sign, digits, at most one point.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# An integer as typed: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def segment_of(route_id: str | Column, offset: int = DIRECTION_OFFSET) -> Column:
    """Segment id of a route: ``route_id - offset`` above the offset, else the id itself.

    NULL stays NULL.  The test is strictly greater, so ``offset`` itself is a
    direction-1 route.
    """
    r = col(route_id)
    return F.when(r > offset, r - offset).when(r <= offset, r)


def direction_of(route_id: str | Column, offset: int = DIRECTION_OFFSET) -> Column:
    """Direction of a route: 2 above the offset, 1 otherwise, NULL for a NULL id."""
    r = col(route_id)
    return F.when(r > offset, F.lit(2)).when(r <= offset, F.lit(1)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a UTC wall-clock timestamp."""
    return col(ts).cast("date")


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to ``ts`` as a double, microseconds kept.

    Computed as a difference of wall-clock timestamps, so it does not depend
    on the session time zone.
    """
    return F.timestamp_diff("MICROSECOND", _epoch(), col(ts)) / F.lit(1e6)


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds from the epoch to a wall-clock timestamp, as a bigint."""
    return F.timestamp_diff("MICROSECOND", _epoch(), col(ts))


def from_epoch_micros(us: str | Column) -> Column:
    """Inverse of :func:`epoch_micros`."""
    return F.timestamp_add("MICROSECOND", col(us), _epoch())


def to_local(ts: str | Column, zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock time in ``zone`` (with its summer time) of a UTC timestamp."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), col(ts))


def time_of_day(ts: str | Column) -> Column:
    """Seconds since midnight of a wall-clock timestamp, as a double."""
    t = col(ts)
    return F.timestamp_diff("MICROSECOND", F.date_trunc("day", t), t) / F.lit(1e6)


# Working days as Spark numbers them (Sunday 1 to Saturday 7): Sunday to Thursday.
WORKING_DAYS = (1, 2, 3, 4, 5)


def is_working_day(ts: str | Column, days: tuple[int, ...] = WORKING_DAYS) -> Column:
    """True when the weekday of ``ts`` is one of ``days`` (Sunday 1 to Saturday 7)."""
    return F.dayofweek(col(ts)).isin(list(days))


def is_sunday_to_thursday(ts: str | Column) -> Column:
    """True on the Israeli working days, Sunday to Thursday."""
    return is_working_day(ts, WORKING_DAYS)


def basename(path: str | Column) -> Column:
    """The text after the final ``/`` (the whole text when there is none)."""
    return F.substring_index(col(path), "/", -1)


def strip_suffix(text: str | Column, n: int) -> Column:
    """Drop the last ``n`` characters; a text of ``n`` characters or fewer gives ''."""
    t = col(text)
    return F.left(t, F.length(t) - F.lit(n))


def source_name(path: str | Column, suffix_len: int = 6) -> Column:
    """Source database name of an archive file: its file name less the extension.

    The archive names every database ``<source>.accdb``, so the rule drops the
    last six characters of the last path component.
    """
    return strip_suffix(basename(path), suffix_len)


def parse_decimal(text: str | Column) -> Column:
    """A blank-trimmed decimal number as a double; anything else gives NULL."""
    t = F.trim(col(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def parse_int_truncating(text: str | Column) -> Column:
    """A typed number read as a double and truncated toward zero to an int.

    ``" 4 "`` gives 4, ``"6.0"`` gives 6 and ``"n/a"`` gives NULL; a value out
    of the int range gives NULL instead of failing.
    """
    return parse_decimal(text).try_cast("int")


def lat_lon(text: str | Column) -> tuple[Column, Column]:
    """Split a ``"lat,lon"`` text into (y, x).

    Piece 1 is the latitude, piece 2 the longitude; blanks around pieces are
    ignored, further pieces are ignored, and a missing or non-numeric piece
    gives NULL.
    """
    pieces = F.split(col(text), ",")
    return parse_decimal(F.get(pieces, 0)), parse_decimal(F.get(pieces, 1))


def speed_kmh(length_m_sum: str | Column, time_s_sum: str | Column) -> Column:
    """``3.6 * metres / seconds`` in km/h; NULL when the time is 0 or NULL."""
    t = col(time_s_sum)
    return F.when(t != 0, F.lit(3.6) * col(length_m_sum) / t)
