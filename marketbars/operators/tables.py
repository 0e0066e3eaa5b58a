"""Keeping the instrument and bar tables current: registration, appends,
updates from the stored marks, and repair.

Appends are keyed: rows whose key is already stored are skipped, so running a
job twice adds nothing (the bar table itself declares no key). One writer per
table is assumed; plain Parquet has no transactions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketbars import schemas
from marketbars.functions.candles import candle_element, parse_body
from marketbars.operators import catalog, ingest

VALUES = ["open", "high", "low", "close", "volume"]
STORED_VALUES = ["openprice", "highprice", "lowprice", "closeprice", "volume"]
DAY_MS = 86_400_000


class UnknownSymbolError(ValueError):
    """Bars were given for a symbol that has no instrument id."""


def new_instruments(instruments: DataFrame, symbols: DataFrame) -> DataFrame:
    """Symbols not yet registered (exact match), each under a new id greater
    than every existing id.

    Ids are the current maximum plus the rank of the symbol among the new
    ones; the new symbols come from one instrument list, so ranking them in
    one ordered window is bounded by the exchange's listing size.
    """
    new = symbols.select("symbol").distinct().join(instruments.select("symbol"), "symbol", "left_anti")
    base = instruments.select(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()
    rank = F.row_number().over(Window.orderBy("symbol"))
    return new.select((base + rank).cast("long").alias("id"), "symbol")


def resolve_ids(instruments: DataFrame) -> DataFrame:
    """Symbol → instrument id; a symbol registered twice resolves to its
    smallest id."""
    return instruments.groupBy("symbol").agg(F.min("id").alias("coin_id"))


def unknown_symbols(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    return bars.select("symbol").distinct().join(instruments.select("symbol"), "symbol", "left_anti")


def bars_under_ids(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Stitched bars ``(symbol, opentime, open..volume)`` under their ids. Input
    bars must have one row per ``(symbol, opentime)``."""
    return bars.join(resolve_ids(instruments), "symbol", "inner").select(
        "symbol", "coin_id", "opentime",
        *[F.col(v).alias(s) for v, s in zip(VALUES, STORED_VALUES)])


def coin_marks(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """``(coin_id, symbol, last_opentime)`` of every instrument id with at least
    one stored bar."""
    return catalog.high_water_marks(bars).join(
        instruments.select(F.col("id").alias("coin_id"), "symbol"), "coin_id", "inner")


def rows_after_marks(marks: DataFrame, pages: DataFrame, hold_back: int = 0) -> DataFrame:
    """Bars for each coin in ``marks`` from parsed update pages.

    Each page loses its last accepted bar, and ``hold_back`` more of its
    newest bars; only open times after the coin's mark are kept. Where pages
    disagree, the latest fetch (then the greatest response id) wins. A symbol
    with several ids updates each of its coins.
    """
    update_pages = pages.filter((F.col("market") == "futures") & (F.col("bar_interval") == "1d")
                                & (F.col("cursor_kind") == "startTime"))
    rows = ingest.accepted_candles(update_pages, drop_last=True)
    if hold_back:
        rows = _hold_back(rows, hold_back)
    candidates = rows.join(marks.select("coin_id", "symbol", "last_opentime"), "symbol", "inner") \
        .filter(F.col("opentime") > F.col("last_opentime"))
    best = candidates.groupBy("coin_id", "opentime").agg(
        F.max(F.struct("fetched_at", "response_id", *VALUES)).alias("b"))
    return best.select("coin_id", "opentime",
                       *[F.col(f"b.{v}").alias(s) for v, s in zip(VALUES, STORED_VALUES)])


def update_rows(bars: DataFrame, instruments: DataFrame, pages: DataFrame,
                hold_back: int = 0) -> DataFrame:
    """Bars newer than each stored coin's mark, from update pages that start
    at the mark (``hold_back=0``: the newest closed bar is taken at once)."""
    return rows_after_marks(coin_marks(bars, instruments), pages, hold_back)


def _hold_back(rows: DataFrame, n: int) -> DataFrame:
    """Also drop the ``n`` newest remaining bars of each page."""
    rank = F.row_number().over(Window.partitionBy("response_id").orderBy(F.col("pos").desc()))
    return rows.withColumn("_r", rank).filter(F.col("_r") > n).drop("_r")


def not_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows whose ``(coin_id, opentime)`` is not in the stored bars."""
    return rows.join(stored.select("coin_id", "opentime"), ["coin_id", "opentime"], "left_anti")


def futures_candles(candles: DataFrame, instruments: DataFrame) -> DataFrame:
    """Well-formed daily futures candles of every instrument id with their symbol;
    of several with one open time, the one with the greatest candle_id."""
    daily = candles.filter((F.col("market") == "futures") & (F.col("bar_interval") == "1d"))
    rows = daily.select("symbol", "candle_id", candle_element(parse_body("candle"), F.lit(0)).alias("c")).filter("c.accepted")
    rows = rows.join(instruments.select(F.col("id").alias("coin_id"), "symbol"), "symbol")
    return rows.groupBy("coin_id", F.col("c.opentime").alias("opentime")).agg(F.max(F.struct("candle_id", *[F.col(f"c.{v}").alias(v) for v in VALUES])).alias("c"))


def missing_bars(bars: DataFrame, instruments: DataFrame, candles: DataFrame) -> DataFrame:
    """Candles between a coin's first and last stored bar that it has no bar for.

    Stored keys and candles meet in one aggregation that combines map-side, so
    repeated bars collapse before they move; no calendar is listed.
    """
    held = futures_candles(candles, instruments)
    keys = bars.filter(F.col("coin_id").isNotNull()).select("coin_id", "opentime", F.lit(None).cast(held.schema["c"].dataType).alias("c"), F.lit(True).alias("stored"))
    days = keys.unionByName(held.withColumn("stored", F.lit(False))).groupBy("coin_id", "opentime").agg(F.max("c").alias("c"), F.max("stored").alias("stored"))
    stored_time, coin = F.when(F.col("stored"), F.col("opentime")), Window.partitionBy("coin_id")
    days = days.withColumn("first", F.min(stored_time).over(coin)).withColumn("last", F.max(stored_time).over(coin))
    holes = days.filter(~F.col("stored") & (F.col("opentime") > F.col("first")) & (F.col("opentime") < F.col("last")))
    return holes.select("coin_id", "opentime", *[F.col(f"c.{v}").alias(s) for v, s in zip(VALUES, STORED_VALUES)])


def _same_value(a, b):
    """Equal as decimal numbers; as text if either is none. Numbers of 10^20 and more are compared to 8 decimals."""
    by_scale = [a.try_cast(t) == b.try_cast(t) for t in ("decimal(38,18)", "decimal(38,8)")]
    return F.coalesce(*by_scale, a.eqNullSafe(b))


def _differs(final: str):
    """True where a stored bar has other values than the candle in ``final``."""
    return ~reduce(and_, [_same_value(F.col(s), F.col(f"{final}.{s}")) for s in STORED_VALUES])


def wrong_bars(bars: DataFrame, instruments: DataFrame, candles: DataFrame, now_ms: int) -> DataFrame:
    """``(coin_id, opentime, wrong_rows, final)``: keys with stored rows that differ from
    the exchange's candle of a day that has ended, with the candle's values."""
    ended = futures_candles(candles, instruments).filter(F.col("opentime") + DAY_MS <= now_ms)
    final = F.struct(*[F.col(f"c.{v}").alias(s) for v, s in zip(VALUES, STORED_VALUES)])
    return bars.join(ended.select("coin_id", "opentime", final.alias("final")), ["coin_id", "opentime"]).filter(_differs("final")) \
        .groupBy("coin_id", "opentime").agg(F.count("*").alias("wrong_rows"), F.first("final").alias("final"))


def corrected_bars(bars: DataFrame, wrong: DataFrame) -> DataFrame:
    """All stored rows, the wrong ones with the candle's values; right rows of the same key stay as written."""
    both = bars.join(wrong.select("coin_id", "opentime", "final"), ["coin_id", "opentime"], "left")
    both = both.withColumn("wrong", F.col("final").isNotNull() & _differs("final"))
    return both.select("coin_id", "opentime", *[F.when(F.col("wrong"), F.col(f"final.{s}")).otherwise(F.col(s)).alias(s) for s in STORED_VALUES])


def new_rejects(rejects: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Rejects not yet recorded (null-safe on ``pos``)."""
    if stored is None:
        return rejects
    cond = (rejects["response_id"] == stored["response_id"]) & rejects["pos"].eqNullSafe(stored["pos"])
    return rejects.join(stored, cond, "left_anti")


def declared_columns() -> list[tuple[str, int, str, str, bool]]:
    """``(table, position, column, type, nullable)`` of the declared tables."""
    out = []
    for table in ("instruments", "daily_bars"):
        for i, f in enumerate(schemas.TABLES[table].fields, start=1):
            out.append((table, i, f.name, f.dataType.simpleString().upper(), f.nullable))
    return out

