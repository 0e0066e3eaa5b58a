"""The whole system as one portfolio: what to hold, what it earned, and how it did per year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.columns import safe_div
from marketbars.operators import portfolio as B
from marketbars.plans import research, universe

CAPITAL = 100_000.0


def _books(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.daily_books(research.signals(research.aligned_usdt_panel(spark, data_dir)))


def target_portfolio(spark: SparkSession, data_dir: str, capital: float = CAPITAL) -> DataFrame:
    """Each day's positions: the mean of the three forecasts, sized so that the
    whole portfolio meets its volatility target."""
    rows = B.positions(_books(spark, data_dir))
    return rows.select("symbol", "ts", "signal", "weight", safe_div(F.col("weight") * capital, F.col("close")).alias("units"))


def backtest_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily results of the target portfolio, before costs."""
    return B.daily_results(_books(spark, data_dir))


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest's statistics per calendar year and over the whole period."""
    return B.summary(backtest_portfolio(spark, data_dir))


def risk_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the portfolio's volatility and return each symbol made."""
    return B.risk_contributions(_books(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The portfolio as it could have been traded: each month's universe, forecasts,
    sizes and trading costs all come from earlier days."""
    members = universe.monthly_universe(spark, data_dir)
    signals = research.causal_signals(research.aligned_usdt_panel(spark, data_dir, min_bars=1), members)
    return B.results_after_costs(B.walk_forward_books(signals), universe.trading_costs(spark, data_dir))
