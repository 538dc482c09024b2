"""Time expressions that do not depend on the session time zone.

Event and order times are instants (Spark ``TIMESTAMP``). Days and hours are
always UTC here, computed from epoch microseconds, so results are the same
whatever ``spark.sql.session.timeZone`` the caller runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(c) -> Column:
    """Microseconds since 1970-01-01T00:00:00Z, NULL for NULL."""
    return F.unix_micros(_col(c))


def micros_to_timestamp(c) -> Column:
    return F.timestamp_micros(_col(c))


def floor_div(c, divisor: int) -> Column:
    """Integer floor division of a long column by a positive constant."""
    c = _col(c)
    return ((c - F.pmod(c, F.lit(divisor))) / F.lit(divisor)).cast("long")


def whole_seconds(c) -> Column:
    """Epoch seconds, cut down to the whole second."""
    return F.unix_seconds(_col(c))


def utc_date(c) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(floor_div(epoch_micros(c), MICROS_PER_DAY).cast("int"))


def utc_hour(c) -> Column:
    """The instant truncated to the start of its UTC hour."""
    return micros_to_timestamp(floor_div(epoch_micros(c), MICROS_PER_HOUR) * F.lit(MICROS_PER_HOUR))


def week_start(date_col) -> Column:
    """Monday of the ISO week holding a date (weeks start Monday 00:00 UTC)."""
    d = _col(date_col)
    # unix_date 0 is a Thursday; shifting by 3 makes Monday remainder 0.
    days = F.unix_date(d)
    return F.date_from_unix_date((days - F.pmod(days + F.lit(3), F.lit(7))).cast("int"))
