"""From stored bars to the research panel ``(symbol, ts, close, ...)``.

The stored bar table has no key and holds repeats, bars stored while still open
and two ids for some symbols, so every reduction here is an aggregation with
map-side combine: a coin holding a third of all rows (mostly exact repeats)
collapses before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketbars.functions.columns import (ends_with, epoch_ms_to_ts, exact_product,
                                          price_decimal, price_double, volume_decimal,
                                          volume_double)

BAR_COLUMNS = ["coin_id", "opentime", "openprice", "highprice", "lowprice",
               "closeprice", "volume"]


def decode_bars(bars: DataFrame) -> DataFrame:
    """Typed bars: open time to a UTC timestamp, price and volume text to
    doubles through DECIMAL(38,8) and DECIMAL(28,8). Every row is kept."""
    return bars.select(
        "coin_id",
        epoch_ms_to_ts("opentime").alias("ts"),
        price_double("openprice").alias("open"),
        price_double("highprice").alias("high"),
        price_double("lowprice").alias("low"),
        price_double("closeprice").alias("close"),
        volume_double("volume").alias("volume"),
    )


def with_symbols(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Stored bars: bar rows whose coin_id is an instrument id, with its symbol.

    Repeats stay. The instrument table is the small side; adaptive execution
    broadcasts it when its measured size allows and sort-merges otherwise.
    """
    inst = instruments.select(F.col("id").alias("coin_id"), "symbol")
    return bars.join(inst, "coin_id", "inner").select("symbol", *BAR_COLUMNS)


def filter_quote(df: DataFrame, quote: str = "USDT", column: str = "symbol") -> DataFrame:
    """Rows whose symbol ends in ``quote`` (case-sensitive, no trimming)."""
    return df.filter(ends_with(column, quote))


def usdt_instruments(instruments: DataFrame, quote: str = "USDT") -> DataFrame:
    return filter_quote(instruments.select("id", "symbol"), quote)


def bar_counts(bars: DataFrame) -> DataFrame:
    """Rows per non-null coin_id, repeats included."""
    return bars.filter(F.col("coin_id").isNotNull()).groupBy("coin_id") \
        .agg(F.count(F.lit(1)).alias("bars"))


def min_history(bars: DataFrame, n: int = 365) -> DataFrame:
    """Coins with at least ``n`` stored rows, repeats included."""
    return bar_counts(bars).filter(F.col("bars") >= n)


def select_symbols(panel: DataFrame, symbols: list[str]) -> DataFrame:
    """Pick series by exact symbol. Apply after :func:`align_calendar`: the
    shared calendar depends on every symbol."""
    return panel.filter(F.col("symbol").isin(list(symbols)))


def load_panel(bars: DataFrame, instruments: DataFrame, quote: str = "USDT",
               min_bars: int | None = 365, with_high_low: bool = False) -> DataFrame:
    """The research scan: one row per USDT symbol and day of stored bars.

    Keeps symbols ending in ``quote`` whose coin has at least ``min_bars``
    stored rows (repeats included). Rows sharing ``(symbol, opentime)``
    (repeats, bars stored while open, two ids of one symbol) resolve to the one
    with the greatest volume, then greatest close, compared as decimals. The
    choice is a ``max`` over a struct, so it combines map-side, and the copies it
    leaves out are counted on the way: bars are scanned once.

    The result is spread by symbol over an explicit number of partitions, for the
    per-symbol steps that follow. Adaptive execution would size them by these
    compact rows, and run the longer aligned series in a handful of tasks.
    """
    stored = filter_quote(with_symbols(bars, instruments), quote)
    order = [volume_decimal("volume").alias("v"), price_decimal("closeprice").alias("c")]
    if with_high_low:
        order += [price_decimal("highprice").alias("h"), price_decimal("lowprice").alias("l")]
    days = stored.groupBy("symbol", "coin_id", "opentime").agg(F.max(F.struct(*order)).alias("best"), F.count(F.lit(1)).alias("copies"))
    days = days.repartition(int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions")), "symbol")
    if min_bars is not None:
        days = days.withColumn("rows", F.sum("copies").over(Window.partitionBy("symbol", "coin_id"))).filter(F.col("rows") >= min_bars)
    out = days.groupBy("symbol", "opentime").agg(F.max("best").alias("best"))
    cols = [F.col("symbol"), epoch_ms_to_ts("opentime").alias("ts"),
            F.col("best.c").cast("double").alias("close")]
    if with_high_low:
        cols += [F.col("best.h").cast("double").alias("high"),
                 F.col("best.l").cast("double").alias("low")]
    return out.select(*cols)


def best_bars(bars: DataFrame, instruments: DataFrame, quote: str = "USDT") -> DataFrame:
    """One bar per symbol and open time, as :func:`load_panel` chooses it, with
    volume, close, high and negated low as decimals ``best.v, c, h, l``."""
    stored = filter_quote(with_symbols(bars, instruments), quote)
    order = F.struct(volume_decimal("volume").alias("v"), price_decimal("closeprice").alias("c"),
                     price_decimal("highprice").alias("h"), (-price_decimal("lowprice")).alias("l"))
    return stored.groupBy("symbol", "opentime").agg(F.max(order).alias("best"))


def align_calendar(panel: DataFrame, value_columns: list[str] | None = None) -> DataFrame:
    """Give every symbol a row for every timestamp any symbol has, with NULL
    values where it has no bar (what a time × symbol pivot does to each series).

    Each symbol's bars are gathered once into a ts → values map (one row per
    symbol, bounded by the days it spans; ``(symbol, ts)`` must be unique). The
    calendar (distinct timestamps, bounded by the days spanned, not by rows or
    symbols) is one scalar subquery over those maps, exploded per symbol and
    looked up in the map. So alignment needs no join, and its output stays
    hash-partitioned by symbol for the per-symbol windows that follow.
    """
    value_columns = value_columns or [c for c in panel.columns if c not in ("symbol", "ts")]
    values = F.struct(*[F.col(c) for c in value_columns])
    by_symbol = panel.groupBy("symbol").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("ts"), values))).alias("_bars"))
    days = by_symbol.select(F.explode(F.map_keys("_bars")).alias("ts")).distinct()
    calendar = days.select(F.sort_array(F.collect_list("ts"))).scalar()
    grid = by_symbol.select("symbol", "_bars", F.explode(calendar).alias("ts"))
    looked_up = F.element_at(F.col("_bars"), F.col("ts"))
    return grid.select("symbol", "ts", *[looked_up[c].alias(c) for c in value_columns])


def drop_incomplete(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows with no missing value (in ``cols``, or in every column)."""
    return df.dropna(how="any", subset=cols)


def order_by_time(df: DataFrame, ascending: bool = True) -> DataFrame:
    """Sort by open time, then symbol, for output only; ties beyond that are
    unordered."""
    ts = F.col("ts").asc() if ascending else F.col("ts").desc()
    return df.orderBy(ts, "symbol")


def trim_rows(df: DataFrame, head: int, tail: int) -> DataFrame:
    """Drop each symbol's first ``head`` and last ``tail`` rows by ts order;
    NULL rows count. Adds ``position`` (1-based, before trimming)."""
    w = Window.partitionBy("symbol").orderBy("ts")
    whole = Window.partitionBy("symbol")
    return df.withColumn("position", F.row_number().over(w)) \
        .withColumn("_n", F.count(F.lit(1)).over(whole)) \
        .filter((F.col("position") > head) & (F.col("position") <= F.col("_n") - tail)) \
        .drop("_n")


def to_wide(panel: DataFrame, symbols: list[str] | None = None,
            value: str = "close") -> DataFrame:
    """Time × symbol matrix for export: one row per ts, one column per symbol.

    Its width is the number of symbols, so it is an export format, not a
    working one. A repeated ``(symbol, ts)`` fails the job, as in a pivot. Rows
    are clustered by ts once; the repeat check (per ts and symbol) and the pivot
    (per ts) both run on that clustering.
    """
    cells = panel.repartition("ts").groupBy("ts", "symbol").agg(
        F.when(F.count(F.lit(1)) > 1,
               F.raise_error(F.lit("repeated (symbol, ts) in pivot input")).cast("double"))
        .otherwise(F.first(value)).alias(value))
    grouped = cells.groupBy("ts")
    pivoted = grouped.pivot("symbol", symbols) if symbols is not None else grouped.pivot("symbol")
    return pivoted.agg(F.first(value)).orderBy("ts")


def quote_volume(bars: DataFrame, instruments: DataFrame, quote: str = "USDT") -> DataFrame:
    """Traded value of every stored ``quote`` bar: exact close × volume."""
    stored = filter_quote(with_symbols(bars, instruments), quote)
    return stored.select("symbol", epoch_ms_to_ts("opentime").alias("ts"),
                         exact_product("closeprice", "volume").alias("usdt_volume"))


def bars_with_volume(bars: DataFrame, instruments: DataFrame, quote: str = "USDT") -> DataFrame:
    """The liquidity scan: stored ``quote`` bars with close and volume as decimals."""
    stored = filter_quote(with_symbols(bars, instruments), quote)
    return stored.select("symbol", epoch_ms_to_ts("opentime").alias("ts"),
                         price_decimal("closeprice").alias("closeprice"),
                         volume_decimal("volume").alias("volume"))
