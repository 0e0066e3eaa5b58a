"""Jobs that ask the exchange for candle pages and instrument lists and land its answers.

Requests are answered by tables of the exchange's candles and symbols where
those are given, otherwise by a transport (see :mod:`marketbars.sources.exchange`);
the default transport lands every request unanswered. Answers are checkpointed,
numbered and appended before anything decodes them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars import schemas
from marketbars.operators import ingest, tables
from marketbars.plans import upkeep
from marketbars.session import checkpoint_dir
from marketbars.sources import exchange
from marketbars.sources.store import TableStore


@dataclass
class Exchange:
    """What answers requests: tables of candles and symbols, or a transport with its endpoints."""

    candles: DataFrame | None = None
    symbols: DataFrame | None = None
    transport: object = None
    endpoints: exchange.Endpoints | None = None

    def pages(self, requests: DataFrame, run_id: int) -> DataFrame:
        if self.candles is None:
            return exchange.fetch_pages(requests, self.transport, self.endpoints, run_id)
        return exchange.pages_from_candles(requests, self.candles, run_id)

    def lists(self, spark: SparkSession) -> DataFrame:
        if self.symbols is None:
            return exchange.fetch_instrument_lists(spark, transport=self.transport, endpoints=self.endpoints)
        return exchange.lists_from_symbols(self.symbols)


def land(store: TableStore, table: str, rows: DataFrame) -> DataFrame:
    """Append fetched rows under new ids above those of ``table``, and return them.

    Ids are unique and rising, not consecutive, so no task has to see all rows.
    """
    schema = schemas.TABLES[table]
    key = schema.fieldNames()[0]
    checkpoint_dir(store.spark)
    rows = rows.checkpoint()
    newest = store.read(table).agg(F.max(key)).first()[0] or 0
    rows = rows.withColumn(key, F.lit(newest + 1) + F.monotonically_increasing_id()).select(*schema.fieldNames())
    store.append(table, rows)
    return rows


def land_pages(store: TableStore, requests: DataFrame, source: Exchange) -> DataFrame:
    """Run every walk of ``requests`` under a new run id and land its pages."""
    newest = store.read("kline_responses").agg(F.max("run_id")).first()[0] or 0
    checkpoint_dir(store.spark)
    return land(store, "kline_responses", source.pages(requests.checkpoint(), newest + 1))


def walk_requests(symbols: DataFrame, market: str, kind: str, cursor: Column) -> DataFrame:
    limit = exchange.FUTURES_PAGE if market == "futures" else exchange.SPOT_PAGE
    return symbols.select(F.lit(market).alias("market"), "symbol", F.lit("1d").alias("bar_interval"), F.lit(kind).alias("cursor_kind"),
                          cursor.cast("long").alias("cursor_ms"), F.lit(limit).alias("page_limit"))


def fetch_exchange_pages(spark: SparkSession, root: str, source: Exchange | None = None) -> DataFrame:
    """Land the instrument lists, update pages for every stored coin from its
    mark, and the whole daily history of every listed instrument without one;
    return the landed pages."""
    store, source = TableStore(spark, root), source or Exchange()
    land(store, "exchange_info", source.lists(spark))
    lists, landed = store.read("exchange_info"), store.read("kline_responses")
    marks = tables.coin_marks(store.read("daily_bars"), store.read("instruments")).groupBy("symbol").agg(F.max("last_opentime").alias("mark"))
    now = F.unix_millis(F.current_timestamp())
    walked = landed.filter((F.col("market") == "spot") & (F.col("bar_interval") == "1d")).select("symbol")
    new_spot = ingest.active_spot_pairs(lists).select("symbol").distinct().join(walked, "symbol", "left_anti")
    new_futures = ingest.active_perpetuals(lists).join(marks, "symbol", "left_anti")
    requests = walk_requests(marks, "futures", "startTime", F.col("mark")).union(
        walk_requests(new_futures, "futures", "endTime", now)).union(walk_requests(new_spot, "spot", "endTime", now))
    return land_pages(store, requests, source)


def resume_backfill_fetch(spark: SparkSession, root: str, source: Exchange | None = None) -> DataFrame:
    """Continue every unfinished backward walk and land the pages it still lacks.

    Pages landed by any earlier run are used, not asked for again, so a run that
    stopped midway loses none and a second run makes no request. Returns one row
    per request made.
    """
    store, source = TableStore(spark, root), source or Exchange()
    walks = ingest.walk_states(store.read("kline_responses")).filter(~F.col("complete"))
    limit = F.when(F.col("market") == "futures", exchange.FUTURES_PAGE).otherwise(exchange.SPOT_PAGE)
    requests = walks.select("market", "symbol", "bar_interval", F.lit("endTime").alias("cursor_kind"),
                            F.coalesce("resume_cursor_ms", "last_cursor_ms").alias("cursor_ms"), limit.alias("page_limit"),
                            F.col("good_pages").cast("int").alias("pages_before"), "landed")
    return land_pages(store, requests, source).select("market", "symbol", "bar_interval", "cursor_ms", "page_limit", "body")


def onboard_listed_perpetuals(spark: SparkSession, root: str, source: Exchange | None = None, now_ms: int | None = None) -> DataFrame:
    """Land the exchange's current lists, register its trading perpetuals, and load
    the daily history of those that have no stored bars; returns the added bars.

    Every step adds only what is missing, so a run that stopped can be repeated.
    """
    store, source = TableStore(spark, root), source or Exchange()
    lists = land(store, "exchange_info", source.lists(spark))
    active = ingest.active_perpetuals(lists)
    upkeep.register(store, active)
    known = tables.coin_marks(store.read("daily_bars"), store.read("instruments"))
    now = F.unix_millis(F.current_timestamp()) if now_ms is None else F.lit(now_ms)
    pages = land_pages(store, walk_requests(active.join(known, "symbol", "left_anti"), "futures", "endTime", now), source)
    return upkeep.load_histories(store, pages)
