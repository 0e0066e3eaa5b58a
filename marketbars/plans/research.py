"""Research jobs: the USDT panel, its forecasts, sizing and evaluation.

Every job starts from the aligned panel: USDT symbols with at least 365 stored
bars, each given a row for every day any of them has a bar (close NULL where it
has none). Positions in a series are rows in ts order, so a gap row counts as a
row, as in the price matrix the studies are written against.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketbars.functions.columns import cap, safe_div, utc_date
from marketbars.functions.stats import annualized_sd, pair_count, pearson_r, sharpe, t_test_p_value
from marketbars.operators import evaluation, forecasts, panel as P, series, sizing
from marketbars.sources.store import read_table

FORECASTS = ("ema_crossover", "breakout", "bollinger_momentum")
SWEEP_LOOKBACKS = (20, 30, 40, 50, 60)


def _tables(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "daily_bars"), read_table(spark, data_dir, "instruments")


def load_usdt_panel(spark: SparkSession, data_dir: str, min_bars: int | None = 365) -> DataFrame:
    """Daily closes of USDT symbols whose coin has ``min_bars`` stored rows."""
    bars, inst = _tables(spark, data_dir)
    return P.load_panel(bars, inst, "USDT", min_bars)


def load_all_usdt_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily closes of every USDT symbol with stored bars, no history filter:
    the scan the causal EMA study starts from."""
    return load_usdt_panel(spark, data_dir, min_bars=None)


def aligned_usdt_panel(spark: SparkSession, data_dir: str, min_bars: int = 365,
                       with_high_low: bool = False) -> DataFrame:
    """The USDT panel on its shared calendar: symbols × calendar days."""
    bars, inst = _tables(spark, data_dir)
    return P.align_calendar(P.load_panel(bars, inst, "USDT", min_bars, with_high_low))


def symbol_series(spark: SparkSession, data_dir: str,
                  symbols: tuple[str, ...] = ("ORVEXUSDT",)) -> DataFrame:
    """Chosen symbols' aligned series; the calendar is built from all symbols."""
    return P.select_symbols(aligned_usdt_panel(spark, data_dir), list(symbols))


def trim_series(spark: SparkSession, data_dir: str, head: int = 250, tail: int = 1) -> DataFrame:
    """Aligned series without their first ``head`` and last ``tail`` rows."""
    df = P.trim_rows(aligned_usdt_panel(spark, data_dir), head, tail)
    return df.select("symbol", "ts", F.col("position").cast("int"), "close")


def wide_close_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned closes as a day × symbol matrix, for export. The pivot itself aligns the series."""
    bars, inst = _tables(spark, data_dir)
    kept = P.min_history(bars).join(P.usdt_instruments(inst), F.col("coin_id") == F.col("id"))
    symbols = [r["symbol"] for r in kept.select("symbol").distinct().orderBy("symbol").collect()]
    return P.to_wide(load_usdt_panel(spark, data_dir), symbols)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return and next-day return on forward-filled closes."""
    df = series.returns(aligned_usdt_panel(spark, data_dir))
    return df.select("symbol", "ts", "close", "returns", "next_day_returns")


def rolling_close_channel(spark: SparkSession, data_dir: str, n: int = 60) -> DataFrame:
    df = series.rolling_extrema(aligned_usdt_panel(spark, data_dir), n)
    return df.select("symbol", "ts", "close", "upper", "lower")


def bollinger_bands(spark: SparkSession, data_dir: str, n: int = 30, k: float = 2.0) -> DataFrame:
    df = series.bollinger_bands(aligned_usdt_panel(spark, data_dir), n, k)
    return df.select("symbol", "ts", "bbm", "bbu", "bbl")


def donchian_channel(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Donchian channel from the highs and lows of the bars giving the closes."""
    df = series.donchian(aligned_usdt_panel(spark, data_dir, with_high_low=True), n, n)
    return df.select("symbol", "ts", "upper", "mid", "lower")


def ema_lines(spark: SparkSession, data_dir: str, fast: int = 8, slow: int = 64) -> DataFrame:
    df = series.ema(aligned_usdt_panel(spark, data_dir), {"ema_fast": fast, "ema_slow": slow})
    return df.select("symbol", "ts", "ema_fast", "ema_slow")


def ema_crossover_forecast(spark: SparkSession, data_dir: str, fast: int = 8, slow: int = 64) -> DataFrame:
    """EMA crossover with whole-series scaling, capped (looks ahead)."""
    df = forecasts.ema_crossover(aligned_usdt_panel(spark, data_dir), fast, slow)
    return df.select("symbol", "ts", "raw_forecast", "adjusted_forecast", "forecast")


def ema_forecast_table(spark: SparkSession, data_dir: str, fast: int = 8, slow: int = 64) -> DataFrame:
    """Causal EMA crossover table with expanding-mean scaling."""
    df = forecasts.ema_forecast(aligned_usdt_panel(spark, data_dir), fast, slow)
    return df.select("symbol", "ts", "close", "returns", "next_day_returns", "ema_fast",
                     "ema_slow", "forecast", "adjusted_forecast", "clamped_forecast")


def breakout_forecast(spark: SparkSession, data_dir: str, lookback: int = 60) -> DataFrame:
    df = forecasts.breakout(aligned_usdt_panel(spark, data_dir), lookback)
    return df.select("symbol", "ts", "forecast")


def bollinger_momentum_forecast(spark: SparkSession, data_dir: str, lookback: int = 30,
                                k: float = 2.0) -> DataFrame:
    df = forecasts.bollinger_momentum(aligned_usdt_panel(spark, data_dir), lookback, k)
    return df.select("symbol", "ts", "forecast")


def _band_positions(df: DataFrame) -> DataFrame:
    df = series.bollinger_bands(df, 30, 2.0)
    df = series.rolling_extrema(df, 60)
    return df.withColumn("bollinger_position", forecasts.band_position("close", "bbl", "bbu")) \
        .withColumn("channel_position", forecasts.band_position("close", "lower", "upper"))


def band_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close within its Bollinger (30, 2) bands and its 60-row channel, −1 to 1."""
    df = _band_positions(aligned_usdt_panel(spark, data_dir))
    return df.select("symbol", "ts", "bollinger_position", "channel_position")


def _universe(df: DataFrame) -> DataFrame:
    """All three forecasts and the next-day return on an aligned panel."""
    df = series.ema(df.select("symbol", "ts", "close"))
    df = series.returns(df)
    df = forecasts.ema_crossover(df).withColumnRenamed("forecast", "ema_crossover")
    df = forecasts.breakout(df, 60, out="breakout")
    return forecasts.bollinger_momentum(df, 30, 2.0, out="bollinger_momentum")


def universe_forecast_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three trend forecasts for every symbol and day, for a signal basket."""
    return universe_forecasts(aligned_usdt_panel(spark, data_dir))


def universe_forecasts(aligned: DataFrame) -> DataFrame:
    return _universe(aligned).select("symbol", "ts", "close", *FORECASTS, "next_day_returns")


def _basket_signal() -> Column:
    """Mean of the three forecasts; NULL if one is."""
    return sum((F.col(f) for f in FORECASTS[1:]), F.col(FORECASTS[0])) / len(FORECASTS)


def signals(aligned: DataFrame) -> DataFrame:
    """``symbol, ts, close, signal, sd, next_day_returns``: the mean of the three
    forecasts where all are present, with the symbol's whole-series volatility."""
    df = _universe(aligned).withColumn("sd", F.stddev_samp("returns").over(series.whole()))
    return df.select("symbol", "ts", "close", _basket_signal().alias("signal"), "sd", "next_day_returns").filter(F.col("signal").isNotNull() & (F.col("sd") > 0))


def causal_signals(aligned: DataFrame, members: DataFrame) -> DataFrame:
    """``symbol, ts, signal, sd, next_day_returns, tradable``, each row from its own
    and earlier days only, but for the next day's return.

    ``members`` has the ``month`` and ``symbol`` of every month's universe. They join
    as one list per symbol, which keeps the panel partitioned as it is.
    """
    df = forecasts.ema_forecast(aligned).withColumnRenamed("clamped_forecast", FORECASTS[0]).drop("forecast")
    df = forecasts.bollinger_momentum(forecasts.breakout(df, 60, out=FORECASTS[1]), 30, 2.0, out=FORECASTS[2])
    df = df.withColumn("sd", F.stddev_samp("returns").over(series.running()))
    df = df.join(members.groupBy("symbol").agg(F.collect_list("month").alias("months")), "symbol", "left")
    tradable = F.coalesce(F.array_contains("months", F.trunc(utc_date(F.unix_millis("ts")), "month")), F.lit(False))
    return df.select("symbol", "ts", _basket_signal().alias("signal"), "sd", "next_day_returns", tradable.alias("tradable"))


def _ema_study(aligned: DataFrame) -> DataFrame:
    """The EMA crossover study frame: returns, EMAs, forecasts, sizes, strategy
    returns, per symbol and day."""
    df = series.ema(aligned.select("symbol", "ts", "close"))
    df = series.returns(df)
    df = forecasts.ema_crossover(df)
    df = sizing.vol_target_position(df)
    df = sizing.forecast_position(df)
    return df.withColumn("vol_target_return", F.col("units") * F.col("returns")) \
        .withColumn("position_return", F.col("position_units") * F.col("next_day_returns")) \
        .withColumn("forecast_return", F.col("forecast") / 10.0 * F.col("next_day_returns"))


def vol_target_units(spark: SparkSession, data_dir: str, capital: float = 100_000.0,
                     target: float = 0.2) -> DataFrame:
    df = series.returns(aligned_usdt_panel(spark, data_dir))
    df = sizing.vol_target_position(df, capital, target)
    return df.select("symbol", "ts", "annualized_risk", "units")


def forecast_position_units(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _ema_study(aligned_usdt_panel(spark, data_dir))
    return df.select("symbol", "ts", F.col("position_units").alias("units"))


def strategy_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _ema_study(aligned_usdt_panel(spark, data_dir))
    return df.select("symbol", "ts", "vol_target_return", "position_return", "forecast_return")


def annualized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of each symbol's daily returns and of its vol-target strategy."""
    df = sizing.vol_target_position(series.returns(aligned_usdt_panel(spark, data_dir)))
    df = df.withColumn("vol_target_return", F.col("units") * F.col("returns"))
    return df.groupBy("symbol").agg(
        F.count("returns").alias("return_days"),
        annualized_sd("returns").alias("annualized_risk"),
        annualized_sd("vol_target_return").alias("portfolio_volatility"))


def mean_abs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _ema_study(aligned_usdt_panel(spark, data_dir))
    return df.groupBy("symbol").agg(F.avg(F.abs("raw_forecast")).alias("mean_abs_raw"),
                                    F.avg("units").alias("mean_units"))


def sharpe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _ema_study(aligned_usdt_panel(spark, data_dir))
    return df.groupBy("symbol").agg(sharpe("forecast_return").alias("forecast_sharpe"),
                                    sharpe("position_return").alias("position_sharpe"))


def _trimmed(df: DataFrame, head: int, tail: int) -> DataFrame:
    """Flag positions ``head < p <= N - tail`` without dropping rows."""
    w = Window.partitionBy("symbol").orderBy("ts")
    pos = F.row_number().over(w)
    n = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    return df.withColumn("in_trim", (pos > head) & (pos <= n - tail))


def _correlation_columns(x: str, y: str, flag: str):
    xs = F.when(F.col(flag), F.col(x))
    ys = F.when(F.col(flag), F.col(y))
    n = pair_count(xs, ys)
    r = F.when(n >= 3, pearson_r(xs, ys))
    return n, r


def forecast_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the scaled EMA forecast with the same day's return, over
    positions 251 to N − 1."""
    df = _trimmed(_ema_study(aligned_usdt_panel(spark, data_dir)), 250, 1)
    n, r = _correlation_columns("adjusted_forecast", "returns", "in_trim")
    out = df.groupBy("symbol").agg(n.alias("n"), r.alias("r"))
    return out.withColumn("p", t_test_p_value("r", "n"))


def ema_crossover_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The EMA crossover study per symbol in one aggregation pass. The final
    equity is the sum of the strategy returns (the last value of their running
    sum)."""
    df = _trimmed(_ema_study(aligned_usdt_panel(spark, data_dir)), 250, 1)
    n, r = _correlation_columns("adjusted_forecast", "returns", "in_trim")
    out = df.groupBy("symbol").agg(
        annualized_sd("returns").alias("annualized_risk"),
        annualized_sd("vol_target_return").alias("portfolio_volatility"),
        F.avg("units").alias("mean_units"),
        sharpe("forecast_return").alias("forecast_sharpe"),
        sharpe("position_return").alias("position_sharpe"),
        n.alias("n"), r.alias("r"),
        F.sum("forecast_return").alias("final_equity"))
    return out.select("symbol", "annualized_risk", "portfolio_volatility", "mean_units",
                      "forecast_sharpe", "position_sharpe", "r",
                      t_test_p_value("r", "n").alias("p"), "final_equity")


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive equity of forecast / 10 × next-day return, and buy-and-hold
    over the days with a forecast."""
    df = _ema_study(aligned_usdt_panel(spark, data_dir))
    df = evaluation.equity_curve(df, "forecast_return")
    df = evaluation.buy_and_hold(df, "forecast")
    return df.select("symbol", "ts", "forecast_return", "equity", "buy_and_hold")


def _buckets(aligned: DataFrame) -> DataFrame:
    df = series.returns(forecasts.ema_crossover(aligned.select("symbol", "ts", "close")))
    df = df.filter(F.col("forecast").isNotNull())
    return evaluation.quantile_buckets(df, "forecast", 10)


def quantile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol decile of each day's capped EMA forecast, tied edges merged."""
    return _buckets(aligned_usdt_panel(spark, data_dir)).select("symbol", "ts", "forecast", "bucket")


def returns_by_forecast_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _buckets(aligned_usdt_panel(spark, data_dir)).filter(F.col("bucket").isNotNull())
    return df.groupBy("symbol", "bucket").agg(
        F.count(F.lit(1)).alias("days"), F.avg("next_day_returns").alias("mean_next_day_return"))


def qq_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q-Q pairs of the 60-row channel position against the next-day return."""
    df = series.returns(_band_positions(aligned_usdt_panel(spark, data_dir)))
    return evaluation.qq_pairs(df, "channel_position", "next_day_returns")


def breakout_sharpe(spark: SparkSession, data_dir: str, lookback: int = 60) -> DataFrame:
    """Sharpe ratio of trading the breakout forecast / 10 × next-day return."""
    df = series.returns(forecasts.breakout(aligned_usdt_panel(spark, data_dir), lookback))
    value = F.col("forecast") / 10.0 * F.col("next_day_returns")
    return df.groupBy("symbol").agg(sharpe(value).alias("sharpe"))


def bollinger_forward_study(spark: SparkSession, data_dir: str) -> DataFrame:
    df = series.returns(forecasts.bollinger_momentum(aligned_usdt_panel(spark, data_dir), 30, 2.0))
    df = df.filter(F.col("forecast").isNotNull() & F.col("next_day_returns").isNotNull())
    return df.select("symbol", "ts", "forecast", "next_day_returns",
                     F.sum("next_day_returns").over(series.running()).alias("cum_next_day_return"))


def _sweep(aligned: DataFrame, lookbacks=SWEEP_LOOKBACKS, k: float = 2.0) -> DataFrame:
    df = series.returns(aligned)
    for lb in lookbacks:
        df = forecasts.bollinger_momentum(df, lb, k, out=f"f{lb}")
    stack = ", ".join(f"{lb}, f{lb}" for lb in lookbacks)
    long = df.selectExpr("symbol", "ts", "next_day_returns",
                         f"stack({len(lookbacks)}, {stack}) as (lookback, forecast)")
    return long.filter(F.col("forecast").isNotNull() & F.col("next_day_returns").isNotNull()) \
        .select("symbol", "ts", F.col("lookback").cast("int"), "forecast", "next_day_returns")


def bollinger_lookback_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bollinger momentum for look-backs 20 to 60, each with the next-day return."""
    return _sweep(aligned_usdt_panel(spark, data_dir))


def lookback_sweep_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _sweep(aligned_usdt_panel(spark, data_dir))
    value = F.col("forecast") / 10.0 * F.col("next_day_returns")
    return df.groupBy("symbol", "lookback").agg(F.count(F.lit(1)).alias("days"),
                                                sharpe(value).alias("sharpe"))


def forecast_sharpes(universe: DataFrame) -> DataFrame:
    """Sharpe ratio of each forecast / 10 × next-day return, per symbol."""
    stack = ", ".join(f"'{name}', {name}" for name in FORECASTS)
    long = universe.selectExpr("symbol", "next_day_returns",
                               f"stack({len(FORECASTS)}, {stack}) as (forecast_name, f)")
    value = F.col("f") / 10.0 * F.col("next_day_returns")
    return long.groupBy("symbol", "forecast_name").agg(F.count(value).alias("days"),
                                                       sharpe(value).alias("sharpe"))


def forecast_sharpe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_sharpes(universe_forecast_panel(spark, data_dir))


def channel_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 60-row channel study: correlation of channel position with the next
    day's return over kept positions 51 to M − 60, and the equity of channel
    position / 10 times returns recomputed on the kept rows alone."""
    df = series.returns(_band_positions(aligned_usdt_panel(spark, data_dir)))
    needed = ["close", "returns", "next_day_returns", "bbm", "bbu", "bbl", "upper", "lower",
              "channel_position"]
    kept = F.lit(True)
    for c in needed:
        kept = kept & F.col(c).isNotNull()
    df = df.withColumn("kept", kept)
    kept_pos = F.sum(F.col("kept").cast("int")).over(series.running())
    kept_n = F.sum(F.col("kept").cast("int")).over(series.whole())
    df = df.withColumn("kept_pos", kept_pos).withColumn("kept_n", kept_n)
    df = df.withColumn("in_range", F.col("kept") & (F.col("kept_pos") > 50)
                       & (F.col("kept_pos") <= F.col("kept_n") - 60))
    # Next kept close: the following row within the symbol's kept rows.
    next_close = F.lead("close").over(Window.partitionBy("symbol", "kept").orderBy("ts"))
    df = df.withColumn("kept_fwd", F.when(F.col("kept"), safe_div(next_close, F.col("close")) - 1))
    n, r = _correlation_columns("channel_position", "next_day_returns", "in_range")
    out = df.groupBy("symbol").agg(
        F.count_if(F.col("kept")).alias("kept_rows"), n.alias("n"), r.alias("r"),
        F.sum(F.col("kept_fwd") * F.col("channel_position") / 10.0).alias("final_equity"))
    return out.select("symbol", "kept_rows", "n", "r", t_test_p_value("r", "n").alias("p"),
                      "final_equity")
