"""Position sizing to a volatility target, and the strategy returns it implies.

Volatility is the whole-series sample standard deviation of daily returns, so
sizing looks ahead like the whole-series forecast scaling does.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.columns import safe_div
from marketbars.operators import series

SQRT_365 = math.sqrt(365.0)


def vol_target_position(df: DataFrame, capital: float = 100_000.0, target: float = 0.2,
                        factor: float = SQRT_365, returns: str = "returns",
                        out: str = "units") -> DataFrame:
    """Units = capital × target ÷ (close × annualized volatility).

    Adds ``annualized_risk`` (sample sd of returns over the whole series ×
    factor) and ``out``; NULL where close is NULL or the risk is NULL or 0.
    """
    risk = F.stddev_samp(returns).over(series.whole()) * F.lit(factor)
    df = df.withColumn("annualized_risk", risk)
    return df.withColumn(out, safe_div(F.lit(capital * target),
                                       F.col("close") * F.col("annualized_risk")))


def forecast_position(df: DataFrame, forecast: str = "adjusted_forecast",
                      capital: float = 100_000.0, multiplier: float = 1.0,
                      target: float = 0.2, factor: float = 19.0,
                      returns: str = "returns", out: str = "position_units") -> DataFrame:
    """Units = forecast × capital × multiplier × target ÷ (10 × close × sd × factor),
    sd being the whole-series sample sd of returns. Uses the uncapped forecast."""
    sd = F.stddev_samp(returns).over(series.whole())
    num = F.col(forecast) * F.lit(capital * multiplier * target)
    return df.withColumn(out, safe_div(num, F.lit(10.0) * F.col("close") * sd * F.lit(factor)))


def strategy_return(weight, ret):
    """Weight × return, NULL when either is NULL; no costs."""
    return weight * ret
