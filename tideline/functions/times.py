"""Microsecond-precision arithmetic on ``timestamp_ntz`` values.

Spark's ``date_trunc``, ``timestampdiff`` and ``lit(datetime)`` convert through the session time
zone, which shifts timestamps in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, pmod

from tideline.functions.columns import as_column, quote_identifier

EPOCH = datetime(1970, 1, 1)

EPOCH_SQL = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROSECOND_SQL = "INTERVAL '0.000001' SECOND"

# ISO 8601: a calendar date, a time with up to six fractional digits, and Z or an offset.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
OFFSET_PATTERN = r"(Z|[+-]([01][0-9]|2[0-3]):?[0-5][0-9])"


def timestamp(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    if value is None:
        return F.expr("CAST(NULL AS TIMESTAMP_NTZ)")
    if value.tzinfo is not None:
        raise ValueError(
            f"expected a time without a zone, meaning UTC, but got {value}"
        )
    return F.expr(f"TIMESTAMP_NTZ'{value.isoformat(' ')}'")


def duration_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return call_function(
        "div", as_column(end) - as_column(start), F.expr(MICROSECOND_SQL)
    )


def to_micros(ts: Column | str, origin: datetime = EPOCH) -> Column:
    return micros_between(timestamp(origin), ts)


def from_micros(micros: Column | str, origin: datetime = EPOCH) -> Column:
    return timestamp(origin) + F.expr(MICROSECOND_SQL) * as_column(micros)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    return floor_div(dividend + (divisor - 1), divisor)


def period_start(ts: Column | str, width: timedelta) -> Column:
    """Truncate a timestamp to the start of its fixed-width, epoch-aligned period."""
    micros = to_micros(ts)
    return from_micros(micros - pmod(micros, lit(duration_micros(width))))


def to_utc_sql(ts_expr: str) -> str:
    """Return SQL that converts a time-zone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return f"({EPOCH_SQL} + {MICROSECOND_SQL} * unix_micros({ts_expr}))"


def parse_instant_sql(expr: str) -> str:
    """Return the SQL equivalent of :func:`parse_instant` for the SQL expression ``expr``."""
    # Strip colons so that both offset formats (+HH:MM and +HHMM) end in a sign and four digits.
    offset = f"CAST(right(replace({expr}, ':', ''), 5) AS INT)"
    offset_minutes = (
        f"IF(endswith({expr}, 'Z'), 0, {offset} div 100 * 60 + {offset} % 100)"
    )
    zone_length = f"CASE WHEN endswith({expr}, 'Z') THEN 1 WHEN substr({expr}, -3, 1) = ':' THEN 6 ELSE 5 END"
    local_time = (
        f"try_cast(left({expr}, length({expr}) - {zone_length}) AS TIMESTAMP_NTZ)"
    )
    return (
        rf"IF({expr} RLIKE r'\A{DATE_PATTERN}T{TIME_PATTERN}{OFFSET_PATTERN}\z', "
        f"{local_time} - INTERVAL '1' MINUTE * {offset_minutes}, NULL)"
    )


def parse_instant(column: str) -> Column:
    """Parse an ISO 8601 string with an offset to a UTC timestamp. Other formats and invalid dates yield null."""
    return F.expr(parse_instant_sql(quote_identifier(column)))
