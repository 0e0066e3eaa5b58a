"""Trend forecasts: signed trend strength, scaled so its average magnitude is
10 and capped at ±20.

A forecast is a function of ``(panel, **params)`` that adds columns to the
panel, for use with ``DataFrame.transform``. Whole-series scaling looks ahead
(the divisor uses every row of the symbol); ``ema_forecast`` is the causal one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.columns import cap, safe_div
from marketbars.operators import series
from marketbars.operators.ema_kernel import STATE_SCHEMA, STEP_SCHEMA, carry_forward

FORECAST_SCALE = 10.0
FORECAST_CAP = 20.0


def scale_forecast(df: DataFrame, raw: str, out: str, mode: str = "whole",
                   target: float = FORECAST_SCALE) -> DataFrame:
    """``target × raw / mean(|raw|)``, the mean over the symbol's whole series
    (``mode="whole"``, looks ahead) or over rows so far (``"expanding"``).
    NULL where the mean is 0 or undefined."""
    window = series.whole() if mode == "whole" else series.running()
    m = F.avg(F.abs(F.col(raw))).over(window)
    return df.withColumn(out, safe_div(F.lit(target) * F.col(raw), m))


def band_position(c: str, lower: str, upper: str):
    """``2 (c − lower) / (upper − lower) − 1``: −1 at the lower band, +1 at the
    upper. NULL when a band is NULL or the band has no width."""
    return safe_div(F.lit(2.0) * (F.col(c) - F.col(lower)), F.col(upper) - F.col(lower)) - 1


def ema_crossover(panel: DataFrame, fast: int = 8, slow: int = 64) -> DataFrame:
    """Fast EMA − slow EMA, scaled by its whole-series mean magnitude, capped.

    Adds ``raw_forecast``, ``adjusted_forecast`` (uncapped) and ``forecast``.
    Not divided by volatility; scale-free in price. Uses ``ema_fast`` and
    ``ema_slow`` when the panel already has them.
    """
    df = panel
    if not {"ema_fast", "ema_slow"} <= set(panel.columns):
        df = series.ema(panel, {"ema_fast": fast, "ema_slow": slow})
    df = df.withColumn("raw_forecast", F.col("ema_fast") - F.col("ema_slow"))
    df = scale_forecast(df, "raw_forecast", "adjusted_forecast", "whole")
    return df.withColumn("forecast", cap("adjusted_forecast", FORECAST_CAP))


def ema_forecast(panel: DataFrame, fast: int = 8, slow: int = 64) -> DataFrame:
    """Causal EMA crossover table: returns, both EMAs, raw, expanding-scaled
    and capped forecast. The first value is ±10; later bars never change
    earlier values."""
    df = series.ema(panel, {"ema_fast": fast, "ema_slow": slow})
    df = series.returns(df)
    df = df.withColumn("forecast", F.col("ema_fast") - F.col("ema_slow"))
    df = scale_forecast(df, "forecast", "adjusted_forecast", "expanding")
    return df.withColumn("clamped_forecast", cap("adjusted_forecast", FORECAST_CAP))


def breakout(panel: DataFrame, lookback: int = 60, out: str = "forecast") -> DataFrame:
    """``20 × band_position`` in the rolling close channel: +20 at a new
    ``lookback``-row high, −20 at a new low, linear between; no smoothing."""
    df = series.rolling_extrema(panel, lookback, upper="_bo_upper", lower="_bo_lower")
    df = df.withColumn(out, F.lit(FORECAST_CAP) * band_position("close", "_bo_lower", "_bo_upper"))
    return df.drop("_bo_upper", "_bo_lower")


def bollinger_momentum(panel: DataFrame, lookback: int = 30, k: float = 2.0,
                       out: str = "forecast") -> DataFrame:
    """``10 × (k (c − lower) / (upper − lower) − 1)``, capped, over Bollinger
    bands of ``lookback`` rows and ``k`` deviations. At k = 2 this is five
    times the rolling z-score before the cap; at other k it is shifted by
    5 (k − 2)."""
    prefix = f"_bm{lookback}_"
    df = series.bollinger_bands(panel, lookback, k, prefix=prefix)
    lower, upper = f"{prefix}l", f"{prefix}u"
    raw = F.lit(FORECAST_SCALE) * (F.lit(float(k)) * safe_div(F.col("close") - F.col(lower),
                                                             F.col(upper) - F.col(lower)) - 1)
    df = df.withColumn(out, cap(raw, FORECAST_CAP))
    return df.drop(f"{prefix}m", lower, upper)


def carry_forecasts(state: DataFrame, bars: DataFrame, fast: int = 8, slow: int = 64) -> DataFrame:
    """Carry the causal forecast of :func:`ema_forecast` over new ``bars``
    ``(symbol, opentime, close)`` from each symbol's saved state.

    One row per symbol: its new state, and in ``steps`` the forecast at each new
    bar. A symbol without a state starts with its first bar; one without new bars
    keeps its state. However bars are split into runs, the values are the same.
    """
    def step(known, new):
        return carry_forward(known, new, (fast, slow), FORECAST_SCALE)

    return state.groupBy("symbol").cogroup(bars.groupBy("symbol")).applyInPandas(step, f"{STATE_SCHEMA}, steps {STEP_SCHEMA}")
