"""Scalar column expressions: text decimals, epoch times, safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored prices and volume are text with 8 decimals. Prices get all the integer
# digits a decimal has (tokens quoted by the billion reach 10^17), volumes 20.
PRICE_DECIMAL = "decimal(38,8)"
VOLUME_DECIMAL = "decimal(28,8)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_decimal(c: str | Column) -> Column:
    """Price text as DECIMAL(38,8); text that is not a decimal gives NULL."""
    return col_(c).try_cast(PRICE_DECIMAL)


def volume_decimal(c: str | Column) -> Column:
    """Volume text as DECIMAL(28,8); text that is not a decimal gives NULL."""
    return col_(c).try_cast(VOLUME_DECIMAL)


def price_double(c: str | Column) -> Column:
    return price_decimal(c).cast("double")


def volume_double(c: str | Column) -> Column:
    return volume_decimal(c).cast("double")


def epoch_ms_to_ts(c: str | Column) -> Column:
    """Epoch milliseconds to a UTC timestamp, whole seconds (``div`` 1000)."""
    return F.timestamp_seconds(F.floor(col_(c) / F.lit(1000)))


def utc_date(ms: str | Column) -> Column:
    """UTC day of epoch milliseconds, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(col_(ms) / F.lit(86_400_000)).cast("int"))


def utc_year(ms: str | Column) -> Column:
    return F.year(utc_date(ms))


def exact_product(price: str | Column, volume: str | Column) -> Column:
    """``price × volume`` from the decimal texts, as a double.

    DECIMAL(16,8) × DECIMAL(21,8) fits DECIMAL(38,16), so the product keeps all
    16 decimals. Values too wide for that (prices of 10^8 and more, volumes of
    10^13 and more) are multiplied as doubles, which keeps 15 digits however
    large one side and small the other.
    """
    narrow = col_(price).try_cast("decimal(16,8)") * col_(volume).try_cast("decimal(21,8)")
    return F.coalesce(narrow.cast("double"), price_double(price) * volume_double(volume))


def safe_div(a: Column, b: Column) -> Column:
    """Division that yields NULL for a zero or NULL divisor (never raises)."""
    return F.try_divide(a, b)


def cap(c: str | Column, limit: float = 20.0) -> Column:
    """Clip to ±limit; NULL stays NULL (``least``/``greatest`` alone would
    turn a NULL into a bound)."""
    x = col_(c)
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(-limit)), F.lit(limit)))


def ends_with(c: str | Column, suffix: str) -> Column:
    """Case-sensitive suffix test, no trimming (pushed to Parquet as
    StringEndsWith)."""
    return col_(c).endswith(suffix)
