"""Evaluation of forecasts: Sharpe ratios, correlation with returns, quantile
buckets, Q-Q pairs and equity curves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketbars.functions.stats import pair_count, pearson_r, t_test_p_value
from marketbars.operators import series


def correlation(df: DataFrame, x: str, y: str, by: str = "symbol") -> DataFrame:
    """Per group: ``n`` complete pairs, Pearson ``r`` and its two-sided p-value.
    ``r`` and ``p`` are NULL when n < 3 or a side is constant."""
    agg = df.groupBy(by).agg(pair_count(x, y).alias("n"), pearson_r(x, y).alias("r"))
    agg = agg.withColumn("r", F.when(F.col("n") >= 3, F.col("r")))
    return agg.withColumn("p", t_test_p_value("r", "n"))


def quantile_buckets(df: DataFrame, value: str, q: int = 10, by: str = "symbol",
                     out: str = "bucket", duplicates: str = "drop") -> DataFrame:
    """Bucket each row by value at its group's quantile edges.

    Edges are the 0, 1/q, ..., 1 quantiles (linear interpolation at position
    p × (count − 1), the exact ``percentile``), right-closed with the minimum
    in bucket 0. Equal edges merge (``duplicates="drop"``) or fail the job
    (``"raise"``). NULL bucket when only one distinct edge remains (a constant
    series) and for NULL values. Ties never split across buckets, unlike
    ``ntile``.
    """
    probs = [i / q for i in range(q + 1)]
    edges = F.percentile(F.col(value), F.array(*[F.lit(p) for p in probs])).over(Window.partitionBy(by))
    df = df.withColumn("_edges", edges)
    distinct = F.array_distinct(F.col("_edges"))
    if duplicates == "raise":
        distinct = F.when(F.size(distinct) == q + 1, distinct).otherwise(
            F.raise_error(F.lit("quantile edges are not unique")).cast("array<double>"))
    df = df.withColumn("_edges", distinct)
    below = F.size(F.filter(F.col("_edges"), lambda e: e < F.col(value)))
    bucket = F.when(F.col(value).isNotNull() & (F.size("_edges") > 1),
                    F.greatest(below - 1, F.lit(0)).cast("int"))
    return df.withColumn(out, bucket).drop("_edges")


def join_forward_returns(forecasts: DataFrame, returns: DataFrame,
                         ret: str = "next_day_returns") -> DataFrame:
    """Forecasts paired with the next-day return of the same symbol and day,
    keeping only complete rows."""
    paired = forecasts.join(returns.select("symbol", "ts", ret), ["symbol", "ts"], "left")
    return paired.dropna(how="any")


def qq_pairs(df: DataFrame, x: str, y: str, by: str = "symbol") -> DataFrame:
    """Two-sample Q-Q data: the i-th smallest ``x`` against the i-th smallest
    ``y`` over each group's complete pairs.

    Each group's two sorted value arrays (bounded by the group's rows, one per
    day for a symbol) are zipped and exploded: no join, and no shuffle beyond
    the grouping the panel already has.
    """
    pairs = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    sorted_ = pairs.groupBy(by).agg(F.sort_array(F.collect_list(x)).alias("_xs"),
                                    F.sort_array(F.collect_list(y)).alias("_ys"))
    zipped = sorted_.select(by, F.posexplode(F.arrays_zip("_xs", "_ys")).alias("_i", "_p"))
    return zipped.select(by, (F.col("_i") + 1).cast("int").alias("rank"),
                         F.col("_p._xs").alias("forecast_quantile"),
                         F.col("_p._ys").alias("return_quantile"))


def equity_curve(df: DataFrame, strategy_return: str, out: str = "equity") -> DataFrame:
    """Additive cumulative strategy return: sums, not products; NULL on rows
    without a return, resuming after them."""
    return series.cumulative_sum(df, strategy_return, out)


def buy_and_hold(df: DataFrame, forecast: str, ret: str = "next_day_returns",
                 out: str = "buy_and_hold") -> DataFrame:
    """Cumulative next-day return over the rows that have a forecast."""
    both = F.col(forecast).isNotNull() & F.col(ret).isNotNull()
    return df.withColumn(out, F.when(both, F.sum(F.when(both, F.col(ret))).over(series.running())))
