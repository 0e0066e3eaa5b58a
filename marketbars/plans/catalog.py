"""Jobs over the stored instrument and bar tables: decoding, joins, summaries,
checks and the symbol listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import catalog as C, panel as P
from marketbars.sources.store import TableStore, read_table


def _bars(spark, d):
    return read_table(spark, d, "daily_bars")


def _inst(spark, d):
    return read_table(spark, d, "instruments")


def decode_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars with typed values; every row kept."""
    return P.decode_bars(_bars(spark, data_dir))


def bars_with_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars with the symbol of their instrument id."""
    return P.with_symbols(_bars(spark, data_dir), _inst(spark, data_dir))


def usdt_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.usdt_instruments(_inst(spark, data_dir))


def min_history_coins(spark: SparkSession, data_dir: str, n: int = 365) -> DataFrame:
    """Coins with at least ``n`` stored rows, repeats included."""
    return P.min_history(_bars(spark, data_dir), n)


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.high_water_marks(_bars(spark, data_dir))


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.history_summary(_bars(spark, data_dir))


def duplicate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.duplicate_bars(_bars(spark, data_dir))


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.latest_bars(_bars(spark, data_dir), _inst(spark, data_dir))


def list_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.list_symbols(_inst(spark, data_dir))


def audit_bar_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existence and rule-violation counts of both stored tables."""
    store = TableStore(spark, data_dir)
    inst = store.read("instruments") if store.exists("instruments") else None
    bars = store.read("daily_bars") if store.exists("daily_bars") else None
    return C.audit_bar_tables(spark, inst, bars)
