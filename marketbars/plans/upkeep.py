"""Jobs that create, fill, update and repair the stored tables.

Each takes a :class:`~marketbars.sources.store.TableStore` root holding
``instruments``, ``daily_bars``, ``kline_responses`` and ``exchange_info``,
writes there, and returns the rows it wrote. Rows are checkpointed (to the
shared ``spark.checkpoint.dir``) before they are written, so the returned
DataFrame does not change when the table it was computed from grows, and a
failed write leaves the table as it was. Rejected pages and elements go to the
``kline_rejects`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars import schemas
from marketbars.functions.columns import cap, epoch_ms_to_ts, utc_year
from marketbars.operators import forecasts, ingest, panel, tables, universe
from marketbars.operators.ema_kernel import STATE_SCHEMA, STEP_SCHEMA
from marketbars.plans import research
from marketbars.session import checkpoint_dir
from marketbars.sources.store import BAR_YEAR, TableStore

DAY_MS = 86_400_000
FORECAST_TABLE = "universe_forecasts"
REJECTS_TABLE = "kline_rejects"
STATE_TABLE = "forecast_states"
SKETCH_TABLE = "monthly_value_sketches"


def _materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def setup_bar_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the instrument and bar tables if absent; report their declared
    columns. Existing tables and their rows are left as they are."""
    store = TableStore(spark, root)
    for name in ("instruments", "daily_bars"):
        store.create(name, schemas.TABLES[name])
    rows = []
    for table, pos, column, dtype, nullable in tables.declared_columns():
        stored = dict((f.name, f.dataType) for f in store.read(table).schema.fields)
        if column not in stored:
            raise ValueError(f"{table} lacks declared column {column}")
        rows.append((table, pos, column, stored[column].simpleString().upper(), nullable))
    schema = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()), T.StructField("data_type", T.StringType()),
        T.StructField("nullable", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def _append_rejects(store: TableStore, rejects: DataFrame) -> None:
    stored = store.read(REJECTS_TABLE, schemas.KLINE_REJECT) if store.exists(REJECTS_TABLE) else None
    fresh = _materialize(store.spark, tables.new_rejects(rejects, stored))
    store.append(REJECTS_TABLE, fresh)


def register_instruments(spark: SparkSession, root: str) -> DataFrame:
    """Register the trading perpetuals of the latest good futures list that
    are not registered yet, under new ids; returns the new rows."""
    store = TableStore(spark, root)
    active = ingest.active_perpetuals(store.read("exchange_info"))
    return register(store, active)


def register(store: TableStore, symbols: DataFrame) -> DataFrame:
    new = _materialize(store.spark, tables.new_instruments(store.read("instruments"), symbols))
    store.append("instruments", new)
    return new


def append(store: TableStore, bars: DataFrame, all_new: bool = False) -> DataFrame:
    """Append stitched bars ``(symbol, opentime, open..volume)`` under their
    instrument ids, skipping keys already stored, in one write. ``all_new`` says
    that none of their coins has bars yet, so the stored ones need not be read.

    Fails before writing anything if a bar's symbol has no instrument.
    Returns the appended rows with their symbol.
    """
    instruments = store.read("instruments")
    missing = tables.unknown_symbols(bars, instruments).limit(1).count()
    if missing:
        raise tables.UnknownSymbolError("bars given for symbols without an instrument id")
    rows = tables.bars_under_ids(bars, instruments)
    if not all_new:
        rows = tables.not_stored(rows, store.read("daily_bars"))
    rows = _materialize(store.spark, rows)
    store.append("daily_bars", rows.select(*schemas.DAILY_BARS.fieldNames()))
    return rows


def append_bars(spark: SparkSession, root: str) -> DataFrame:
    """Append the stitched futures history of registered symbols."""
    store = TableStore(spark, root)
    history = ingest.perp_history(store.read("kline_responses"))
    registered = history.join(store.read("instruments").select("symbol"), "symbol", "left_semi")
    out = append(store, registered)
    return out.select(*schemas.DAILY_BARS.fieldNames())


def backfill_new_perpetuals(spark: SparkSession, root: str) -> DataFrame:
    """Register every trading perpetual, then load each one's stitched daily
    history into the bar table; returns the appended bars."""
    store = TableStore(spark, root)
    active = ingest.active_perpetuals(store.read("exchange_info"))
    register(store, active)
    walks = ingest.futures_walks(store.read("kline_responses"))
    pages = ingest.parse_pages(walks).join(active, "symbol", "left_semi")
    _append_rejects(store, ingest.rejects_of(pages))
    history = ingest.stitch_history(pages, ["symbol"])
    out = append(store, history)
    return out.select("symbol", *schemas.DAILY_BARS.fieldNames())


def load_histories(store: TableStore, responses: DataFrame) -> DataFrame:
    """Stitch walks of coins without stored bars, write what was rejected, and append and return the bars."""
    pages = ingest.parse_pages(responses)
    _append_rejects(store, ingest.rejects_of(pages))
    return append(store, ingest.stitch_history(pages, ["symbol"]), all_new=True)


def update(store: TableStore, hold_back: int = 0) -> DataFrame:
    """Append bars newer than each stored coin's mark from landed update pages."""
    bars, instruments = store.read("daily_bars"), store.read("instruments")
    pages = ingest.parse_pages(store.read("kline_responses").filter(F.col("cursor_kind") == "startTime"))
    _append_rejects(store, ingest.rejects_of(pages))
    # Every row is newer than its coin's latest stored bar, so none is stored yet.
    rows = _materialize(store.spark, tables.update_rows(bars, instruments, pages, hold_back))
    store.append("daily_bars", rows)
    return rows


def update_daily_bars(spark: SparkSession, root: str, hold_back: int = 0) -> DataFrame:
    """Bring each stored coin up to date from landed update pages."""
    return update(TableStore(spark, root), hold_back)


def repair_bar_gaps(spark: SparkSession, root: str, candles: DataFrame) -> DataFrame:
    """Fill holes inside stored histories with the exchange's own candles; returns the added bars."""
    store = TableStore(spark, root)
    rows = _materialize(spark, tables.missing_bars(store.read("daily_bars"), store.read("instruments"), candles))
    store.append("daily_bars", rows)
    return rows


def reconcile_stored_bars(spark: SparkSession, root: str, candles: DataFrame, now_ms: int) -> DataFrame:
    """Give stored bars that differ from the exchange's final candles the candles' values,
    such as bars stored while their day was open; returns the corrected keys.

    The bar table is rewritten only if a row is wrong, and keeps its layout.
    """
    store = TableStore(spark, root)
    bars = store.read("daily_bars")
    wrong = _materialize(spark, tables.wrong_bars(bars, store.read("instruments"), candles, now_ms))
    if not wrong.isEmpty():
        rows = tables.corrected_bars(bars, wrong)
        if store.by_year("daily_bars"):
            _rewrite_by_year(store, rows)
        else:
            store.rewrite("daily_bars", rows)
    return wrong.select("coin_id", "opentime", "wrong_rows", "final.*")


def _rewrite_by_year(store: TableStore, bars: DataFrame) -> str:
    order = [BAR_YEAR, "coin_id", "opentime"]
    rows = bars.withColumn(BAR_YEAR, utc_year("opentime"))
    return store.rewrite("daily_bars", rows.repartitionByRange(*order).sortWithinPartitions(*order), BAR_YEAR)


def partition_bar_table(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the bar table in one folder per UTC year, sorted by coin and open
    time within files; returns the rewritten table with its ``bar_year``."""
    store = TableStore(spark, root)
    return spark.read.parquet(_rewrite_by_year(store, store.read("daily_bars")))


def advance_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Append new bars from landed update pages, and carry each symbol's causal EMA
    forecast over them from its saved state; returns the forecasts at the new bars.

    The first run builds the states from the stored history. Later ones read only
    bars after each state, also those that a stopped run left without forecasts.
    """
    store = TableStore(spark, root)
    if not store.exists(STATE_TABLE):
        _carry_states(store)
    update(store)
    steps = _carry_states(store)
    return steps.select("symbol", epoch_ms_to_ts("s.opentime").alias("ts"), "s.close", "s.ema_fast", "s.ema_slow", "s.forecast", "s.adjusted_forecast",
                        cap("s.adjusted_forecast", forecasts.FORECAST_CAP).alias("clamped_forecast"))


def _carry_states(store: TableStore) -> DataFrame:
    """Bring every state up to its symbol's latest bar; ``(symbol, s)`` for each bar passed."""
    spark, instruments = store.spark, store.read("instruments")
    state = store.read(STATE_TABLE) if store.exists(STATE_TABLE) else spark.createDataFrame([], STATE_SCHEMA)
    spans = panel.filter_quote(panel.with_symbols(store.read("daily_bars"), instruments)).groupBy("symbol").agg(F.min("opentime").alias("first"), F.max("opentime").alias("last"))
    behind = spans.join(state.select("symbol", "last_opentime"), "symbol", "left").filter("last_opentime is null or last > last_opentime")
    behind = _materialize(spark, behind.select("symbol", F.coalesce(F.col("last_opentime") + 1, "first").alias("since")))
    start = behind.agg(F.min("since")).first()[0]
    if start is None:
        return spark.createDataFrame([], f"symbol string, s {STEP_SCHEMA[6:-1]}")
    bars = panel.best_bars(store.read_bars_since(start), instruments).join(behind, "symbol").filter("opentime >= since")
    carried = _materialize(spark, forecasts.carry_forecasts(state, bars.select("symbol", "opentime", F.col("best.c").cast("double").alias("close"))))
    store.rewrite(STATE_TABLE, carried.drop("steps"))
    return carried.select("symbol", F.explode("steps").alias("s"))


def traded_value_edges(spark: SparkSession, root: str) -> DataFrame:
    """Write a value sketch for every month from the latest summarized one on, and
    return the quartile edges of all periods from the sketches alone.

    The latest month may have grown: its new sketch is added, and the one over
    more bars counts. Earlier months' bars are not read again.
    """
    store = TableStore(spark, root)
    known = store.read(SKETCH_TABLE) if store.exists(SKETCH_TABLE) else None
    latest = known.agg(F.max(F.datediff("month", F.lit("1970-01-01"))).cast("long") * DAY_MS).first()[0] if known else None
    bars = store.read("daily_bars") if latest is None else store.read_bars_since(latest)
    fresh = universe.monthly_value_sketches(bars, store.read("instruments"))
    if known is not None:
        fresh = fresh.join(known.groupBy("month").agg(F.max("bars").alias("had")), "month", "left").filter("had is null or bars > had").drop("had")
    store.append(SKETCH_TABLE, _materialize(spark, fresh))
    sketches = store.read(SKETCH_TABLE).groupBy("month").agg(F.max_by(F.struct("bars", "sketch"), "bars").alias("s")).select("month", "s.*")
    return universe.value_edges(sketches)


def perp_history(spark: SparkSession, root: str) -> DataFrame:
    """Stitch the landed futures walks, and write what was rejected in them to ``kline_rejects``."""
    store = TableStore(spark, root)
    pages = ingest.parse_pages(ingest.futures_walks(store.read("kline_responses")))
    _append_rejects(store, ingest.rejects_of(pages))
    return ingest.stitch_history(pages, ["symbol"])


def parse_kline_pages(spark: SparkSession, root: str) -> DataFrame:
    """Decode every landed candle page, and write what was rejected to ``kline_rejects``."""
    store = TableStore(spark, root)
    pages = ingest.parse_pages(store.read("kline_responses"))
    _append_rejects(store, ingest.rejects_of(pages))
    return ingest.accepted_candles(pages).select(*ingest.KLINE_COLUMNS)


def dedupe_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the bar table with one row per (coin_id, opentime), as a new
    table version; returns the kept rows."""
    store = TableStore(spark, root)
    from marketbars.operators.catalog import dedupe_bars

    kept = _materialize(spark, dedupe_bars(store.read("daily_bars")))
    store.rewrite("daily_bars", kept)
    return kept


def refresh_forecasts_after_update(spark: SparkSession, root: str) -> DataFrame:
    """Daily run: append new bars from update pages, then recompute all three
    forecasts on the whole updated history (whole-series scaling and the
    calendar change when bars arrive) and write the forecast table as a new
    version."""
    store = TableStore(spark, root)
    update(store)
    table = _materialize(spark, research.universe_forecasts(
        research.aligned_usdt_panel(spark, root)))
    store.rewrite(FORECAST_TABLE, table)
    return store.read(FORECAST_TABLE, table.schema)
