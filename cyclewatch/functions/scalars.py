"""Scalar column expressions for consistent null handling, timestamp arithmetic and number formatting."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to divisors so constant signals score zero instead of raising a division-by-zero error.
EPSILON = 1e-6

# Sums of squares may overflow for values above `OVERFLOW_THRESHOLD`. Multiplying by
# `OVERFLOW_SCALE_FACTOR` is exact and brings any double into a safe range.
OVERFLOW_THRESHOLD = 1e140
OVERFLOW_SCALE_FACTOR = 2.0**-560


def is_finite(value: Column) -> Column:
    """Return whether `value` is finite; never null. Spark sorts NaN above infinity, so NaN is also rejected."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def is_null_or_nan(value: Column) -> Column:
    return value.isNull() | F.isnan(value)


def null_to_false(condition: Column) -> Column:
    """Treat a null condition as false."""
    return F.coalesce(condition, F.lit(False))


def constant_join_key(key_value: str, non_null_column: str) -> Column:
    """Return a constant join key. A plain literal would be constant-folded, leaving the join without a key."""
    return F.when(F.col(non_null_column).isNotNull(), key_value)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division; `/` would cast to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end` at microsecond precision, regardless of the session time zone."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a `timestamp_ntz` literal. `lit` alone would interpret the value in the system time zone."""
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def epoch_seconds(timestamp: Column) -> Column:
    """Return wall-clock seconds since 1970-01-01 as an exact decimal."""
    return (timestamp - timestamp_ntz_literal(datetime(1970, 1, 1))).cast(
        "decimal(18, 6)"
    )


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a `timestamp_ntz` to the hour. `date_trunc` would convert through the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def three_decimals(value: Column) -> Column:
    """Format a number to three decimal places. Zero is unsigned, and nulls are preserved."""
    return F.when(value == 0, F.lit("0.000")).when(
        value.isNotNull(), F.format_string("%.3f", value)
    )
