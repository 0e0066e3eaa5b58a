"""Per-symbol window operators over a panel ``(symbol, ts, close, ...)``.

All windows share ``partitionBy("symbol").orderBy("ts")`` so chained
operators reuse one exchange and one sort. Look-backs count rows, not time
(``rowsBetween``), and a frame yields a value only when every row in it is
present, as a rolling pandas window does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window, WindowSpec

from marketbars.functions.columns import safe_div


def by_time(partition: str | list[str] = "symbol") -> WindowSpec:
    return Window.partitionBy(partition).orderBy("ts")


def last_n(n: int, partition: str | list[str] = "symbol") -> WindowSpec:
    return by_time(partition).rowsBetween(1 - n, 0)


def running(partition: str | list[str] = "symbol") -> WindowSpec:
    return by_time(partition).rowsBetween(Window.unboundedPreceding, 0)


def whole(partition: str | list[str] = "symbol") -> WindowSpec:
    return Window.partitionBy(partition)


def full_window(c: str, n: int, partition: str | list[str] = "symbol") -> Column:
    """True where the last ``n`` rows (current included) all have ``c``."""
    return F.count(F.col(c)).over(last_n(n, partition)) == n


def returns(panel: DataFrame, close: str = "close", out: str = "returns",
            next_out: str | None = "next_day_returns",
            partition: str | list[str] = "symbol") -> DataFrame:
    """Simple return on forward-filled closes, and the next row's return.

    ``f`` is the latest present close at or before the row; the return is
    ``f[t] / f[t-1] − 1``. A gap row gives 0 and the next bar carries the whole
    move; rows after delisting give 0.
    """
    filled = F.last(F.col(close), ignorenulls=True).over(running(partition))
    df = panel.withColumn("_ffill", filled)
    df = df.withColumn(out, safe_div(F.col("_ffill"), F.lag("_ffill").over(by_time(partition))) - 1)
    if next_out:
        df = df.withColumn(next_out, F.lead(out).over(by_time(partition)))
    return df.drop("_ffill")


def rolling_extrema(panel: DataFrame, n: int, close: str = "close",
                    upper: str = "upper", lower: str = "lower") -> DataFrame:
    """Highest and lowest close over the last ``n`` rows, current included;
    NULL unless all ``n`` are present."""
    ok = full_window(close, n)
    return panel.withColumn(upper, F.when(ok, F.max(close).over(last_n(n)))) \
        .withColumn(lower, F.when(ok, F.min(close).over(last_n(n))))


def bollinger_bands(panel: DataFrame, n: int = 30, k: float = 2.0, close: str = "close",
                    prefix: str = "bb") -> DataFrame:
    """Middle = ``n``-row mean; upper, lower = middle ± k × population standard
    deviation; NULL unless all ``n`` closes are present."""
    ok = full_window(close, n)
    mid = F.avg(close).over(last_n(n))
    sd = F.stddev_pop(close).over(last_n(n))
    df = panel.withColumn(f"{prefix}m", F.when(ok, mid)) \
        .withColumn("_bbs", F.when(ok, sd))
    df = df.withColumn(f"{prefix}u", F.col(f"{prefix}m") + F.lit(float(k)) * F.col("_bbs")) \
        .withColumn(f"{prefix}l", F.col(f"{prefix}m") - F.lit(float(k)) * F.col("_bbs"))
    return df.drop("_bbs")


def donchian(panel: DataFrame, lower_n: int = 20, upper_n: int = 20,
             high: str = "high", low: str = "low", close: str = "close") -> DataFrame:
    """Donchian channel: rolling max of highs over ``upper_n`` rows, rolling min
    of lows over ``lower_n`` rows and their midpoint. A row counts as present
    when it has a bar (``close``); all three are NULL unless both frames are
    full. Pass ``high=low=close`` for a close-only channel."""
    ok = full_window(close, upper_n) & full_window(close, lower_n)
    df = panel.withColumn("upper", F.when(ok, F.max(high).over(last_n(upper_n)))) \
        .withColumn("lower", F.when(ok, F.min(low).over(last_n(lower_n))))
    return df.withColumn("mid", (F.col("upper") + F.col("lower")) / 2)


def expanding_mean(df: DataFrame, c: str | Column, out: str) -> DataFrame:
    """Mean of the present values so far, current row included."""
    x = F.col(c) if isinstance(c, str) else c
    return df.withColumn(out, F.avg(x).over(running()))


def cumulative_sum(df: DataFrame, c: str, out: str) -> DataFrame:
    """Running sum that is NULL on NULL rows and resumes after them."""
    return df.withColumn(out, F.when(F.col(c).isNotNull(), F.sum(c).over(running())))


def ema(panel: DataFrame, spans: dict[str, int] | None = None, close: str = "close") -> DataFrame:
    """Seeded recursive EMAs per symbol, one output column per span.

    The recursion has no window-frame form (and its closed form overflows on
    long series), so each symbol's series goes through one grouped pandas call
    with all spans at once. A group is one symbol's calendar, bounded by the
    days spanned. Filter and project before this step: Catalyst cannot see
    through it.
    """
    from marketbars.operators.ema_kernel import ema_group

    spans = spans or {"ema_fast": 8, "ema_slow": 64}
    out_schema = T.StructType(list(panel.schema.fields) +
                              [T.StructField(name, T.DoubleType(), True) for name in spans])

    def per_symbol(pdf):
        return ema_group(pdf, spans, close)

    return panel.groupBy("symbol").applyInPandas(per_symbol, schema=out_schema)
