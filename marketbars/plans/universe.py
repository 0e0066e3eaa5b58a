"""Liquidity jobs: traded value of USDT bars and liquidity quartiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators import panel as P, universe as U
from marketbars.plans import research
from marketbars.sources.store import read_table


def _tables(spark, data_dir):
    return read_table(spark, data_dir, "daily_bars"), read_table(spark, data_dir, "instruments")


def load_usdt_bars_with_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored USDT bar with close and volume as exact decimals."""
    return P.bars_with_volume(*_tables(spark, data_dir))


def quote_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close × volume of every stored USDT bar, exact, as a double."""
    return P.quote_volume(*_tables(spark, data_dir))


def average_quote_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily traded value per USDT symbol, over all ids of the symbol."""
    return U.average_quote_volume(quote_volume(spark, data_dir))


def liquidity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.liquidity_tiers(average_quote_volume(spark, data_dir))


def approx_liquidity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.approx_liquidity_tiers(average_quote_volume(spark, data_dir))


def sharpe_by_liquidity_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean forecast Sharpe ratio per liquidity quartile and forecast."""
    sharpes = research.forecast_sharpe_table(spark, data_dir)
    tiers = liquidity_tiers(spark, data_dir).select("symbol", "volume_quantile")
    joined = sharpes.join(tiers, "symbol", "inner")
    return joined.groupBy("volume_quantile", "forecast_name").agg(
        F.count("sharpe").alias("symbols"), F.avg("sharpe").alias("mean_sharpe"))


def monthly_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The universe of each month as it could be chosen at the month's start."""
    return U.monthly_universe(*_tables(spark, data_dir))


def trading_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of one trade per USDT symbol and month, from daily highs and lows."""
    return U.trading_costs(*_tables(spark, data_dir))
