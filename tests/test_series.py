"""Small expected-value cases for returns, EMAs, bands and forecasts."""

import pytest
from pyspark.sql import functions as F

from marketbars.operators import evaluation, forecasts, series
from tests.helpers import close_to, column, panel

CLOSES = [10, 11, 13, 12, 15, 14, 18, 17]


def test_returns_on_sample_series(spark):
    df = series.returns(panel(spark, CLOSES))
    close_to(column(df, "returns"),
             [None, 0.1, 0.181818, -0.076923, 0.25, -0.066667, 0.285714, -0.055556])
    close_to(column(df, "next_day_returns"),
             [0.1, 0.181818, -0.076923, 0.25, -0.066667, 0.285714, -0.055556, None])


def test_returns_forward_fill_over_gaps(spark):
    df = series.returns(panel(spark, [None, 10, 11, None, 12.1, None]))
    close_to(column(df, "returns"), [None, None, 0.1, 0.0, 0.1, 0.0])


@pytest.mark.parametrize("closes,span,expected", [
    (CLOSES, 2, [None, 10.5, 12.166667, 12.055556, 14.018519, 14.006173, 16.668724, 16.889575]),
    (CLOSES, 4, [None, None, None, 11.5, 12.9, 13.34, 15.204, 15.9224]),
    ([None, None, None, None, 10, 11, 13], 4, [None, None, None, None, 10, 10.4, 11.44]),
    ([None, None, 10, 12, 13], 4, [None, None, None, 11, 11.8]),
    ([10, 10, 10, 10, None, 20], 4, [None, None, None, 10, 10, 15.263158]),
    ([1, 2, 3], 4, [None, None, None]),
])
def test_ema_seeding_and_gaps(spark, closes, span, expected):
    df = series.ema(panel(spark, closes), {"e": span})
    close_to(column(df, "e"), expected)


def test_ema_crossover_whole_series_scaling(spark):
    df = forecasts.ema_crossover(panel(spark, CLOSES), 2, 4)
    close_to(column(df, "forecast"), [None, None, None, 5.820815, 11.71924, 6.979804, 15.3466, 10.133541])


def test_ema_forecast_expanding_scaling(spark):
    df = forecasts.ema_forecast(panel(spark, CLOSES), 2, 4)
    close_to(column(df, "clamped_forecast"),
             [None, None, None, 10, 13.362832, 8.539776, 15.398007, 10.133541])


def test_breakout(spark):
    df = forecasts.breakout(panel(spark, CLOSES), 3)
    close_to(column(df, "forecast"), [None, None, 20, 0, 20, 6.666667, 20, 10])


@pytest.mark.parametrize("k,expected", [
    (2.0, [None, None, 6.681531, 0, 6.681531, 1.336306, 6.864065, 1.961161]),
    (3.0, [None, None, 11.681531, 5, 11.681531, 6.336306, 11.864065, 6.961161]),
])
def test_bollinger_momentum(spark, k, expected):
    df = forecasts.bollinger_momentum(panel(spark, CLOSES), 3, k)
    close_to(column(df, "forecast"), expected)


def test_flat_window_gives_null_forecasts(spark):
    df = panel(spark, [5] * 10)
    assert all(v is None for v in column(forecasts.breakout(df, 3), "forecast"))
    assert all(v is None for v in column(forecasts.bollinger_momentum(df, 3), "forecast"))
    bands = series.bollinger_bands(df, 3)
    row = bands.orderBy("ts").collect()[-1]
    assert row["bbu"] == row["bbl"] == row["bbm"] == 5.0


def test_expanding_mean_and_cumulative_sum(spark):
    df = panel(spark, [None, 1, None, 3])
    close_to(column(series.expanding_mean(df, "close", "m"), "m"), [None, 1, 1, 2])
    df = panel(spark, [None, 1, None, 2])
    close_to(column(series.cumulative_sum(df, "close", "s"), "s"), [None, 1, None, 3])


def test_rolling_extrema_needs_a_full_window(spark):
    df = series.rolling_extrema(panel(spark, [1, 3, None, 4, 5, 2]), 2)
    close_to(column(df, "upper"), [None, 3, None, None, 5, 5])
    close_to(column(df, "lower"), [None, 1, None, None, 4, 2])


def test_quantile_buckets_merge_tied_edges(spark):
    values = [-20, -20, -20, -20, 0, 5, 10, 20, 20, 20]
    df = evaluation.quantile_buckets(panel(spark, values), "close", 4)
    assert column(df, "bucket") == [0, 0, 0, 0, 0, 1, 1, 2, 2, 2]
    const = evaluation.quantile_buckets(panel(spark, [1, 1, 1]), "close", 4)
    assert column(const, "bucket") == [None, None, None]


def test_quantile_buckets_can_raise_on_tied_edges(spark):
    df = evaluation.quantile_buckets(panel(spark, [1, 1, 1, 2]), "close", 4, duplicates="raise")
    with pytest.raises(Exception):
        df.collect()


def test_correlation_and_p_value(spark):
    rows = [("S", float(x), float(y)) for x, y in zip([1, 2, 3, 4, 5], [2, 1, 4, 3, 5])]
    df = spark.createDataFrame(rows, "symbol string, x double, y double")
    out = evaluation.correlation(df, "x", "y").first()
    close_to([out["r"], out["p"]], [0.8, 0.104088])
    assert out["n"] == 5


def test_small_panel_helpers(spark):
    from marketbars.operators import ingest, panel as P

    df = panel(spark, [3, None, 1])
    assert P.drop_incomplete(df).count() == 2
    assert [r.close for r in P.order_by_time(df, ascending=False).collect()] == [1.0, None, 3.0]
    rets = series.returns(df)
    paired = evaluation.join_forward_returns(df.withColumn("forecast", F.lit(1.0)), rets)
    assert paired.count() == 1
    assert ingest.concat_pages(df, df, df).count() == 9


def test_wide_matrix_and_repeated_keys(spark):
    from marketbars.operators import panel as P

    df = panel(spark, [1, 2, 3]).unionByName(panel(spark, [4, None, 6], symbol="BBBUSDT"))
    rows = P.to_wide(df).collect()
    assert [(r["AAAUSDT"], r["BBBUSDT"]) for r in rows] == [(1.0, 4.0), (2.0, None), (3.0, 6.0)]
    with pytest.raises(Exception):
        P.to_wide(df.unionByName(panel(spark, [9]))).collect()
