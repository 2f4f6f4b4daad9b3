"""UTC date keys that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallyfit.functions.literals import quoted

_SECONDS_PER_DAY = 86_400
_SECONDS_PER_WEEK = 7 * _SECONDS_PER_DAY
# Epoch day 0 is a Thursday, so the first Sunday is day 3. Its rounding window starts half a day
# before the epoch.
_FIRST_SUNDAY_EPOCH_DAY = 3
_ROUNDING_OFFSET_SECONDS = _SECONDS_PER_DAY // 2


def nearest_week(epoch_seconds_col: str) -> Column:
    """Return the date of the nearest Sunday 00:00 UTC. Wednesday noon rounds up.

    The result is null only if the input is null or the epoch day overflows a 32-bit date.
    """
    seconds = f"double({quoted(epoch_seconds_col)})"
    epoch_day = f"floor(({seconds} + {_ROUNDING_OFFSET_SECONDS}) / {_SECONDS_PER_WEEK}) * 7 + {_FIRST_SUNDAY_EPOCH_DAY}"
    return expr(f"date_from_unix_date(try_cast({epoch_day} AS int))")


def year_start(year_col: str) -> Column:
    """Return 1 January of the given year. As in ISO 8601, year 0 precedes year 1."""
    return expr(f"make_date({quoted(year_col)}, 1, 1)")


def ceil_epoch_seconds(timestamp_col: str) -> Column:
    """Round a timestamp up to whole epoch seconds.

    Comparing epoch seconds with the result is equivalent to comparing them with the timestamp,
    and cannot overflow.
    """
    seconds, micros = (
        f"{fn}({quoted(timestamp_col)})" for fn in ("unix_seconds", "unix_micros")
    )
    return expr(f"{seconds} + int({micros} % 1000000 != 0)")


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = f"unix_micros({quoted(timestamp_col)})"
    per_day = _SECONDS_PER_DAY * 1_000_000
    return expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {per_day})) div {per_day}))"
    )
