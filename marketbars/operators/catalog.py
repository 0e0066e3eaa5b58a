"""Summaries and checks of the stored bar table.

Everything reduces through aggregations that combine map-side, so a coin
holding a large share of repeated rows is collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.columns import price_decimal, volume_decimal
from marketbars.operators.panel import BAR_COLUMNS

VALUE_COLUMNS = ["openprice", "highprice", "lowprice", "closeprice", "volume"]


def high_water_marks(bars: DataFrame) -> DataFrame:
    """Latest stored open time per non-null coin_id: the updater's marks."""
    return bars.filter(F.col("coin_id").isNotNull()).groupBy("coin_id") \
        .agg(F.max("opentime").alias("last_opentime"))


def history_summary(bars: DataFrame) -> DataFrame:
    """Rows, distinct days and first and last open time per coin."""
    per_day = bars.filter(F.col("coin_id").isNotNull()).groupBy("coin_id", "opentime") \
        .agg(F.count(F.lit(1)).alias("copies"))
    return per_day.groupBy("coin_id").agg(
        F.sum("copies").cast("long").alias("bars"),
        F.count(F.lit(1)).alias("distinct_days"),
        F.min("opentime").alias("first_opentime"),
        F.max("opentime").alias("last_opentime"))


def duplicate_bars(bars: DataFrame) -> DataFrame:
    """Keys stored more than once, with copies and distinct value texts."""
    per_text = bars.filter(F.col("coin_id").isNotNull()) \
        .groupBy("coin_id", "opentime", *VALUE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_text.groupBy("coin_id", "opentime").agg(
        F.sum("copies").cast("long").alias("copies"),
        F.count(F.lit(1)).alias("distinct_values"))
    return per_key.filter(F.col("copies") > 1)


def latest_bars(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every stored row at each registered coin's newest open time, with its
    symbol; repeats at the mark repeat.

    The marks are one row per coin, so the join that picks the rows moves only
    coins and open times, or nothing where the marks fit a broadcast.
    """
    marks = high_water_marks(bars).join(instruments.select(F.col("id").alias("coin_id"), "symbol"), "coin_id")
    newest = marks.withColumnRenamed("last_opentime", "opentime")
    return bars.select("coin_id", "opentime").join(newest, ["coin_id", "opentime"]).select("opentime", "symbol", "coin_id")


def list_symbols(instruments: DataFrame) -> DataFrame:
    """All registered symbols as one JSON array (code-point order, repeats
    kept) and their count, as the listing service serves them."""
    return instruments.agg(
        F.to_json(F.sort_array(F.collect_list("symbol"))).alias("symbols"),
        F.count(F.lit(1)).alias("symbol_count"))


def dedupe_bars(bars: DataFrame) -> DataFrame:
    """One row per ``(coin_id, opentime)``: greatest volume, then close, then
    high (compared as decimals, unparsable text last), then the smallest value
    texts in column order. Rows without coin_id are dropped. Running it on its
    own output returns the same rows.

    The choice is a ``min`` over a struct of (is-null, negated decimal) pairs
    and the texts, so it combines map-side.
    """
    key = []
    for dec in (volume_decimal("volume"), price_decimal("closeprice"), price_decimal("highprice")):
        key += [dec.isNull(), -dec]
    cols = [k.alias(f"k{i}") for i, k in enumerate(key)] + [F.col(c) for c in VALUE_COLUMNS]
    best = bars.filter(F.col("coin_id").isNotNull()).groupBy("coin_id", "opentime") \
        .agg(F.min(F.struct(*cols)).alias("best"))
    return best.select("coin_id", "opentime", *[F.col(f"best.{c}").alias(c) for c in VALUE_COLUMNS])


def _stack(df: DataFrame, table: str, names: list[str]) -> DataFrame:
    """One row per check from a one-row frame with columns c0, c1, ..."""
    pairs = ", ".join(f"'{n}', cast(c{i} as bigint)" for i, n in enumerate(names))
    return df.selectExpr(f"'{table}' as table_name",
                         f"stack({len(names)}, {pairs}) as (check_name, violations)")


INSTRUMENT_CHECKS = ["missing", "id_null", "symbol_null", "id_repeated"]
BAR_CHECKS = ["missing", "coin_id_null", "coin_id_unknown", "value_null", "key_repeated",
              "row_repeated"]


def audit_bar_tables(spark: SparkSession, instruments: DataFrame | None,
                     bars: DataFrame | None) -> DataFrame:
    """Violation counts of the rules the table declarations state, one row per
    table and check.

    instruments: missing, id_null, symbol_null, id_repeated (rows minus
    distinct non-null ids). daily_bars: missing, coin_id_null, coin_id_unknown
    (non-null ids absent from instruments), value_null, key_repeated (rows with
    coin_id minus their distinct keys), row_repeated (rows minus distinct rows).
    A missing table (``None``) gives 1 for ``missing`` and 0 for the rest.
    """
    one = spark.range(1)
    if instruments is None:
        inst = _stack(one.selectExpr("1 as c0", "0 as c1", "0 as c2", "0 as c3"),
                      "instruments", INSTRUMENT_CHECKS)
    else:
        agg = instruments.agg(
            F.lit(0).alias("c0"),
            F.count_if(F.col("id").isNull()).alias("c1"),
            F.count_if(F.col("symbol").isNull()).alias("c2"),
            (F.count(F.lit(1)) - F.count_distinct("id")).alias("c3"))
        inst = _stack(agg, "instruments", INSTRUMENT_CHECKS)
    if bars is None:
        bar = _stack(one.selectExpr("1 as c0", *[f"0 as c{i}" for i in range(1, 6)]),
                     "daily_bars", BAR_CHECKS)
    else:
        value_null = F.lit(False)
        for c in BAR_COLUMNS[1:]:
            value_null = value_null | F.col(c).isNull()
        with_id = bars.filter(F.col("coin_id").isNotNull())
        if instruments is None:
            unknown = with_id
        else:
            unknown = with_id.join(instruments.select(F.col("id").alias("coin_id")),
                                   "coin_id", "left_anti")
        unknown_n = unknown.agg(F.count(F.lit(1))).scalar()
        distinct_n = bars.distinct().agg(F.count(F.lit(1))).scalar()
        agg = bars.agg(
            F.lit(0).alias("c0"),
            F.count_if(F.col("coin_id").isNull()).alias("c1"),
            unknown_n.alias("c2"),
            F.count_if(value_null).alias("c3"),
            (F.count("coin_id") - F.count_distinct("coin_id", "opentime")).alias("c4"),
            (F.count(F.lit(1)) - distinct_n).alias("c5"))
        bar = _stack(agg, "daily_bars", BAR_CHECKS)
    return inst.unionByName(bar)
