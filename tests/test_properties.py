"""Properties of the forecasts and brute-force checks of the EMA and the
quantile buckets on random series with gaps."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from marketbars.operators import evaluation, panel as P, series
from marketbars.plans import research
from marketbars.sources.store import read_table

DAY0 = dt.datetime(2024, 1, 1)


def random_panel(spark, n_symbols=40, seed=7):
    rng = np.random.default_rng(seed)
    rows, series_by_symbol = [], {}
    for s in range(n_symbols):
        length = int(rng.integers(1, 160))
        closes = np.exp(np.cumsum(rng.normal(0, 0.03, length))) * 100
        closes[rng.random(length) < 0.15] = np.nan
        if s % 5 == 0:
            closes[: int(rng.integers(0, 80))] = np.nan  # late listing
        sym = f"S{s:03d}USDT"
        series_by_symbol[sym] = closes
        for i, c in enumerate(closes):
            rows.append((sym, DAY0 + dt.timedelta(days=i), None if np.isnan(c) else float(c)))
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, close double")
    return df, series_by_symbol


def brute_ema(closes, n):
    """The EMA rule written out row by row."""
    alpha = 2.0 / (n + 1)
    out = [None] * len(closes)
    if len(closes) < n:
        return out
    head = [c for c in closes[:n] if not math.isnan(c)]
    e = sum(head) / len(head) if head else None
    out[n - 1] = e
    gap = 0
    for t in range(n, len(closes)):
        c = closes[t]
        if e is None:
            if not math.isnan(c):
                e = c
        elif math.isnan(c):
            gap += 1
        else:
            d = (1 - alpha) ** (gap + 1)
            e = (d * e + alpha * c) / (d + alpha)
            gap = 0
        out[t] = e
    return out


def test_ema_matches_brute_force(spark):
    df, by_symbol = random_panel(spark)
    got = series.ema(df, {"fast": 8, "slow": 64}).collect()
    index = {(r.symbol, r.ts): r for r in got}
    for sym, closes in by_symbol.items():
        for span, name in ((8, "fast"), (64, "slow")):
            want = brute_ema(list(closes), span)
            for i, w in enumerate(want):
                g = index[(sym, DAY0 + dt.timedelta(days=i))][name]
                if w is None:
                    assert g is None, (sym, span, i, g)
                else:
                    assert g is not None and abs(g - w) <= 1e-9 * abs(w), (sym, span, i, g, w)


def test_quantile_buckets_match_brute_force(spark):
    df, by_symbol = random_panel(spark, seed=11)
    got = {(r.symbol, r.ts): r.bucket for r in
           evaluation.quantile_buckets(df.filter(F.col("close").isNotNull()), "close", 10).collect()}
    for sym, closes in by_symbol.items():
        values = closes[~np.isnan(closes)]
        if not values.size:
            continue
        edges = np.unique(np.quantile(values, np.linspace(0, 1, 11)))
        for i, c in enumerate(closes):
            if np.isnan(c):
                continue
            want = None if len(edges) < 2 else max(int((edges < c).sum()) - 1, 0)
            assert got[(sym, DAY0 + dt.timedelta(days=i))] == want


def _universe(spark, aligned):
    return research.universe_forecasts(aligned).orderBy("symbol", "ts").collect()


def test_forecasts_are_bounded_and_order_free(spark, small_dir):
    aligned = research.aligned_usdt_panel(spark, small_dir)
    rows = _universe(spark, aligned)
    for r in rows:
        for name in ("ema_crossover", "breakout", "bollinger_momentum"):
            v = r[name]
            assert v is None or -20.0 <= v <= 20.0
    shuffled = aligned.repartition(7).orderBy(F.rand(3)).repartition(5)
    assert _universe(spark, shuffled) == rows


def test_forecasts_ignore_price_scale(spark, small_dir):
    aligned = research.aligned_usdt_panel(spark, small_dir)
    base = _universe(spark, aligned)
    scaled = _universe(spark, aligned.withColumn("close", F.col("close") * 1000.0))
    for a, b in zip(base, scaled):
        for name in ("ema_crossover", "breakout", "bollinger_momentum"):
            if a[name] is None:
                assert b[name] is None
            else:
                assert abs(a[name] - b[name]) <= 1e-6


def test_causal_forecasts_ignore_later_bars(spark, small_dir):
    from marketbars.operators import forecasts

    aligned = research.aligned_usdt_panel(spark, small_dir)
    cutoff = aligned.agg(F.timestamp_seconds(F.percentile(F.unix_seconds("ts"), F.lit(0.6)).cast("long"))).first()[0]
    early = aligned.filter(F.col("ts") <= cutoff)

    def values(df):
        df = forecasts.ema_forecast(df)
        df = forecasts.breakout(df, 60, out="bo")
        df = forecasts.bollinger_momentum(df, 30, out="bm")
        return {(r.symbol, r.ts): (r.clamped_forecast, r.bo, r.bm) for r in
                df.filter(F.col("ts") <= cutoff).collect()}

    full, part = values(aligned), values(early)
    assert full.keys() == part.keys()
    for key, a in full.items():
        b = part[key]
        for x, y in zip(a, b):
            assert (x is None and y is None) or abs(x - y) <= 1e-9 * max(1.0, abs(x))


def test_panel_resolves_repeats_and_open_bars(spark, small_dir):
    bars = read_table(spark, small_dir, "daily_bars")
    inst = read_table(spark, small_dir, "instruments")
    panel = P.load_panel(bars, inst)
    assert panel.count() == panel.select("symbol", "ts").distinct().count()
