"""Universe selection by liquidity: mean daily traded value and its quartiles
across symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketbars.functions.columns import exact_product, utc_date
from marketbars.operators.panel import best_bars

LABELS = ["Q1", "Q2", "Q3", "Q4"]


def average_quote_volume(quote_volume: DataFrame) -> DataFrame:
    """Mean traded value per symbol over its stored bars, repeats included."""
    return quote_volume.groupBy("symbol").agg(F.avg("usdt_volume").alias("usdt_volume"))


def _label(value: str, edges: str, labels, merge: bool):
    # Means of doubles can differ in the last digit between two passes, so a
    # value just above the top edge still belongs to the last label.
    distinct = F.array_distinct(F.col(edges))
    if not merge:
        distinct = F.when(F.size(distinct) == len(labels) + 1, distinct).otherwise(
            F.raise_error(F.lit("liquidity quartile edges are not unique")).cast("array<double>"))
    below = F.size(F.filter(distinct, lambda e: e < F.col(value)))
    bucket = F.when(F.size(distinct) > 1, F.least(F.greatest(below - 1, F.lit(0)), F.lit(len(labels) - 1)))
    return F.element_at(F.array(*[F.lit(x) for x in labels]), (bucket + 1).cast("int"))


def liquidity_tiers(avg_volume: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Label symbols Q1 (least liquid) to Q4 by exact quartile of ``usdt_volume``.

    Edges are the 0, 0.25, 0.5, 0.75 and 1 quantiles with linear interpolation,
    right-closed, the minimum in Q1. Equal edges fail the job. Edges and labels
    come from the same means, one value per symbol in one task: means computed
    twice can differ in their last digit, which moves a symbol that lies on an edge.
    """
    labels = labels or LABELS
    q = len(labels)
    probs = F.array(*[F.lit(i / q) for i in range(q + 1)])
    edges = F.percentile("usdt_volume", probs).over(Window.partitionBy())
    return avg_volume.withColumn("_edges", edges).select(
        "symbol", "usdt_volume", _label("usdt_volume", "_edges", labels, merge=False).alias("volume_quantile"))


def approx_liquidity_tiers(avg_volume: DataFrame, labels: list[str] | None = None,
                           accuracy: int = 10_000) -> DataFrame:
    """Quartile labels from approximate edges, for universes too large to sort.

    Inner edges come from ``percentile_approx`` (rank error at most n /
    ``accuracy``); the outer edges are the exact minimum and maximum. Equal
    edges merge; labels never decrease as the value grows.
    """
    labels = labels or LABELS
    q = len(labels)
    inner = F.percentile_approx("usdt_volume", [i / q for i in range(1, q)], accuracy)
    row = avg_volume.select(F.concat(F.array(F.min("usdt_volume")), inner,
                                     F.array(F.max("usdt_volume"))).alias("edges"))
    edges = row.select("edges").scalar()
    return avg_volume.withColumn("_edges", edges).select(
        "symbol", "usdt_volume", _label("usdt_volume", "_edges", labels, merge=True).alias("volume_quantile"))


def monthly_universe(bars: DataFrame, instruments: DataFrame, quote: str = "USDT", min_bars: int = 365) -> DataFrame:
    """Symbols tradable at each month's start, with their liquidity quartile as known then.

    A symbol counts if it has ``min_bars`` bars before the month and one in the
    month before it. Only running totals of earlier months are used, so later
    bars never change a row. Months are UTC; equal edges merge upwards.
    """
    best = best_bars(bars, instruments, quote)
    month = F.trunc(utc_date("opentime"), "month")
    value = exact_product("best.c", "best.v")
    months = best.groupBy("symbol", month.alias("traded")).agg(F.count("*").alias("bars"), F.count(value).alias("valued"), F.sum(value).alias("value"))
    so_far = Window.partitionBy("symbol").orderBy("traded").rowsBetween(Window.unboundedPreceding, 0)
    known = months.select("symbol", F.add_months("traded", 1).alias("month"), F.sum("bars").over(so_far).alias("bars"),
                          F.try_divide(F.sum("value").over(so_far), F.sum("valued").over(so_far)).alias("usdt_volume")).filter(F.col("bars") >= min_bars)
    edges = F.percentile("usdt_volume", F.array(*[F.lit(i / 4) for i in (1, 2, 3)])).over(Window.partitionBy("month"))
    below = F.size(F.filter("edges", lambda e: e < F.col("usdt_volume")))
    return known.withColumn("edges", edges).select("month", "symbol", "bars", "usdt_volume", F.when(
        F.col("usdt_volume").isNotNull(), F.element_at(F.array(*[F.lit(x) for x in LABELS]), below + 1)).alias("volume_quantile"))


DAY_MS = 86_400_000


def trading_costs(bars: DataFrame, instruments: DataFrame, quote: str = "USDT") -> DataFrame:
    """What one trade costs per symbol and UTC month, as a share of its value.

    Half the mean Corwin-Schultz spread of the month's pairs of consecutive days,
    at least 0. The spread sets each day's range against that of both days
    together, since volatility grows with time and the spread doesn't. A pair
    belongs to its later day's month.
    """
    rows = best_bars(bars, instruments, quote).select("symbol", "opentime", F.col("best.h").cast("double").alias("h"), (-F.col("best.l")).cast("double").alias("l"))
    by_time = Window.partitionBy("symbol").orderBy("opentime")
    rows = rows.select("*", *[F.lag(c).over(by_time).alias(f"{c}0") for c in ("opentime", "h", "l")])
    pairs = rows.filter((F.col("opentime") - F.col("opentime0") == DAY_MS) & (F.col("h") > F.col("l")) & (F.col("l") > 0) & (F.col("h0") > F.col("l0")) & (F.col("l0") > 0))
    k = 3 - 2 * 2 ** 0.5
    square = lambda high, low: F.pow(F.log(high / low), 2)
    days, both = square(F.col("h"), F.col("l")) + square(F.col("h0"), F.col("l0")), square(F.greatest("h", "h0"), F.least("l", "l0"))
    a = (F.sqrt(2 * days) - F.sqrt(days)) / k - F.sqrt(both / k)
    spread = 2 * (F.exp(a) - 1) / (F.exp(a) + 1)
    return pairs.groupBy("symbol", F.trunc(utc_date("opentime"), "month").alias("month")).agg(
        F.count("*").alias("pairs"), F.greatest(F.avg(spread) / 2, F.lit(0.0)).alias("cost"))


SKETCH_SIZE = 2000


def monthly_value_sketches(bars: DataFrame, instruments: DataFrame, quote: str = "USDT") -> DataFrame:
    """``(month, bars, sketch)``: one mergeable quantile sketch of daily traded value per UTC month.

    At this size a sketch's ranks are off by less than a hundredth, merged ones too.
    """
    value = exact_product("best.c", "best.v")
    rows = best_bars(bars, instruments, quote).select(F.trunc(utc_date("opentime"), "month").alias("month"), value.alias("value")).filter("value is not null")
    return rows.groupBy("month").agg(F.count("*").alias("bars"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def value_edges(sketches: DataFrame) -> DataFrame:
    """Quartile edges of traded value per month, per year and over all months, from monthly sketches alone."""
    period = lambda name, start: F.struct(F.lit(name).alias("period"), start.alias("key"))
    month = F.col("month")
    each = F.explode(F.array(period("month", month), period("year", F.trunc(month, "year")), period("all", F.lit(None).cast("date"))))
    merged = sketches.select("month", "bars", "sketch", each.alias("p")).groupBy("p").agg(
        F.min("month").alias("first"), F.sum("bars").alias("bars"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    edges = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"q{int(100 * q)}") for q in (0.25, 0.5, 0.75)]
    return merged.select("p.period", F.coalesce("p.key", "first").alias("start"), "bars", *edges)
