"""Jobs over the landed responses: decoded candles, rejects, page bounds,
stitched histories, walk status and the instrument lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import ingest as I
from marketbars.sources.store import read_table


def _responses(spark, d):
    return read_table(spark, d, "kline_responses")


def parse_kline_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.parse_kline_pages(_responses(spark, data_dir))


def kline_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.kline_rejects(_responses(spark, data_dir))


def drop_open_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted candles without each page's last one (no shuffle)."""
    pages = I.parse_pages(_responses(spark, data_dir))
    return I.accepted_candles(pages, drop_last=True).select(*I.KLINE_COLUMNS)


def page_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.page_bounds(_responses(spark, data_dir))


def perp_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.perp_history(_responses(spark, data_dir))


def spot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.spot_history(_responses(spark, data_dir))


def resume_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.resume_points(_responses(spark, data_dir))


def active_perpetuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.active_perpetuals(read_table(spark, data_dir, "exchange_info"))


def active_spot_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.active_spot_pairs(read_table(spark, data_dir, "exchange_info"))
