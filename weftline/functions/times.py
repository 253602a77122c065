"""Time arithmetic that does not depend on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_diff,
    unix_date,
    unix_micros,
)

from weftline.functions.columns import named
from weftline.functions.numbers import integer_divide


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_time_units(duration: timedelta | int) -> int:
    """Convert ``duration`` to the units used by :func:`to_numeric_time`."""
    return to_micros(duration) if isinstance(duration, timedelta) else duration


def period_number(epoch_micros: Column, period: timedelta) -> Column:
    """Return the number of periods between the epoch and ``epoch_micros``, rounded down."""
    period_micros = to_micros(period)
    return integer_divide(
        epoch_micros - pmod(epoch_micros, lit(period_micros)), period_micros
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return date_from_unix_date(
        period_number(unix_micros(timestamp), timedelta(days=1)).cast("int")
    )


def to_numeric_time(df: DataFrame, time_col: str) -> Column:
    """Convert a timestamp or UTC date column to epoch microseconds. Integer columns are only cast to bigint."""
    dtype = dict(df.dtypes)[time_col]
    if dtype == "timestamp":
        return unix_micros(named(time_col))
    if dtype == "timestamp_ntz":
        return timestamp_diff(
            "MICROSECOND", expr("TIMESTAMP_NTZ '1970-01-01'"), named(time_col)
        )
    if dtype == "date":
        return unix_date(named(time_col)) * lit(to_micros(timedelta(days=1)))
    if dtype in ("tinyint", "smallint", "int", "bigint"):
        return named(time_col).cast("bigint")
    raise ValueError(f"{time_col} must hold timestamps, dates or integers, not {dtype}")


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows and watermarks."""
    return f"{to_micros(duration)} microseconds"
