"""Forecasts carried from saved state against the whole series' table, on prices made up for the test."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from marketbars import schemas
from marketbars.operators import forecasts
from marketbars.operators.ema_kernel import STATE_SCHEMA
from marketbars.plans import upkeep
from marketbars.sources.store import TableStore

DAY = 86_400_000
COLUMNS = ["ema_fast", "ema_slow", "forecast", "adjusted_forecast"]


def series(symbol, n, missing, seed):
    rng, price = random.Random(seed), 100.0
    for i in range(n):
        price *= 1 + rng.gauss(0, 0.03)
        yield symbol, i * DAY, None if missing(i) else price


@pytest.mark.parametrize("cuts", [[0, 130], [0, 90, 91, 92, 130], [0, 3, 40, 64, 130]])
def test_any_split_equals_the_whole_series(spark, cuts):
    rows = [*series("A", 130, lambda i: i % 11 == 5, 1), *series("B", 130, lambda i: i < 70, 2), *series("C", 60, lambda i: False, 3), *series("D", 100, lambda i: i in (63, 64, 65), 4)]
    bars = spark.createDataFrame(rows, "symbol string, opentime long, close double")
    table = forecasts.ema_forecast(bars.select("symbol", F.timestamp_seconds(F.col("opentime") / 1000).alias("ts"), "close"))
    expected = {(r["symbol"], int(r["ts"].replace(tzinfo=dt.timezone.utc).timestamp()) * 1000): r for r in table.collect()}
    state, seen = spark.createDataFrame([], STATE_SCHEMA), 0
    for a, b in zip(cuts, cuts[1:]):
        carried = forecasts.carry_forecasts(state, bars.filter((F.col("opentime") >= a * DAY) & (F.col("opentime") < b * DAY))).checkpoint()
        state = carried.drop("steps")
        for row in carried.select("symbol", F.explode("steps").alias("s")).select("symbol", "s.*").collect():
            seen += 1
            for c in COLUMNS:
                e = expected[row["symbol"], row["opentime"]][c]
                assert row[c] is None if e is None else row[c] == pytest.approx(e, rel=1e-9, abs=1e-9), (row, c)
    assert seen == len(rows)


def test_a_day_starts_from_saved_state(spark, scratch):
    store = TableStore(spark, scratch)
    price = lambda i: f"{100 + i % 7}.0"
    bars = [(1, i * DAY, *[price(i)] * 4, "1.0") for i in range(100)]

    def page(rid, first, last):
        body = json.dumps([[i * DAY, *[price(i)] * 4, "1.0"] for i in range(first, last + 1)])
        return spark.createDataFrame([(rid, 1, "futures", "klines", "AUSDT", "1d", 1, first * DAY, "startTime", 500, dt.datetime(2025, 1, 1), 200, body)], schemas.KLINE_RESPONSES)

    spark.createDataFrame([(1, "AUSDT"), (2, "AUSDT"), (3, "AUSDC")], schemas.INSTRUMENTS).write.parquet(store.path("instruments"))
    spark.createDataFrame(bars + [(2, 98 * DAY, *["9"] * 4, "0.5")], schemas.DAILY_BARS).write.parquet(store.path("daily_bars"))
    page(1, 99, 102).write.parquet(store.path("kline_responses"))
    days = lambda df: sorted((r["ts"] - dt.datetime(1970, 1, 1)).days for r in df.collect())
    assert days(upkeep.advance_forecasts(spark, scratch)) == [100, 101]
    state = store.read("forecast_states").collect()
    assert days(upkeep.advance_forecasts(spark, scratch)) == [] and store.read("forecast_states").collect() == state
    # A run that stopped after adding bars is made good by the next one.
    store.append("kline_responses", page(2, 101, 104))
    upkeep.update_daily_bars(spark, scratch)
    store.append("kline_responses", page(3, 103, 105))
    assert days(upkeep.advance_forecasts(spark, scratch)) == [102, 103, 104]
    assert store.read("forecast_states").first()["rows"] == 105
