"""Whole study queries against plain loops, on bars made up for the test."""

import datetime as dt
import random

import numpy as np
import pytest

from marketbars import schemas
from marketbars.plans import research
from marketbars.sources.store import TableStore

DAY = 86_400_000
DAYS = 500
FIRST = 19_000


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    """A folder with two symbols' bars, and per symbol its (close, high, low) by day; None on days without a bar."""
    rng, root = random.Random(9), str(tmp_path_factory.mktemp("market"))
    held, rows = {"AUSDT": [], "BUSDT": []}, []
    for coin, (symbol, days) in enumerate(held.items()):
        price = 100.0
        for i in range(DAYS):
            price *= rng.uniform(0.95, 1.055)
            if coin == 1 and (i < 30 or i in (200, 201)):
                days.append(None)
                continue
            close, high, low = round(price, 4), round(price * 1.03, 4), round(price * 0.96, 4)
            days.append((close, high, low))
            rows.append((coin, (FIRST + i) * DAY, str(close), str(high), str(low), str(close), "5"))
    store = TableStore(spark, root)
    spark.createDataFrame([(i, s) for i, s in enumerate(held)], schemas.INSTRUMENTS).write.parquet(store.path("instruments"))
    spark.createDataFrame(rows, schemas.DAILY_BARS).write.parquet(store.path("daily_bars"))
    return root, held


def full(days, at, n):
    """The last ``n`` days up to ``at``, if all have a bar."""
    window = days[max(at - n + 1, 0):at + 1]
    return window if len(window) == n and None not in window else None


def place(close, low, high):
    return 2 * (close - low) / (high - low) - 1


def studied(days):
    """Per day: Bollinger position, channel position and the next day's return."""
    filled, last = [], None
    for d in days:
        last = d[0] if d else last
        filled.append(last)
    out = []
    for i in range(len(days)):
        month, channel = full(days, i, 30), full(days, i, 60)
        band = channel_place = None
        if month:
            closes = np.array([d[0] for d in month])
            band = place(days[i][0], closes.mean() - 2 * closes.std(), closes.mean() + 2 * closes.std())
        if channel:
            closes = [d[0] for d in channel]
            channel_place = place(days[i][0], min(closes), max(closes))
        known = i + 1 < len(days) and filled[i] is not None
        out.append((band, channel_place, filled[i + 1] / filled[i] - 1 if known else None))
    return out


def by_day(rows):
    start = dt.datetime(1970, 1, 1) + dt.timedelta(days=FIRST)
    return {(r["symbol"], (r["ts"] - start).days): tuple(r)[2:] for r in rows}


def same(found, expected):
    assert [v is None for v in found] == [v is None for v in expected]
    assert [v for v in found if v is not None] == pytest.approx([v for v in expected if v is not None], abs=1e-9)


def test_channels_and_positions(spark, market):
    root, held = market
    donchian, places = (by_day(f(spark, root).collect()) for f in (research.donchian_channel, research.band_positions))
    assert len(donchian) == len(places) == 2 * DAYS
    for symbol, days in held.items():
        for i, (band, channel, _) in enumerate(studied(days)):
            same(places[symbol, i], (band, channel))
            window = full(days, i, 50)
            upper, lower = (max(d[1] for d in window), min(d[2] for d in window)) if window else (None, None)
            same(donchian[symbol, i], (upper, window and (upper + lower) / 2, lower))


def test_quantile_pairs_and_channel_study(spark, market):
    root, held = market
    pairs, study = research.qq_pairs(spark, root).orderBy("symbol", "rank").collect(), {r["symbol"]: r for r in research.channel_study(spark, root).collect()}
    for symbol, days in held.items():
        rows = [(c, r, d[0]) for d, (b, c, r) in zip(days, studied(days)) if c is not None and b is not None and r is not None]
        own = [r for r in pairs if r["symbol"] == symbol]
        assert [r["rank"] for r in own] == list(range(1, len(rows) + 1))
        same([r["forecast_quantile"] for r in own], sorted(c for c, _, _ in rows))
        same([r["return_quantile"] for r in own], sorted(r for _, r, _ in rows))
        inner = np.array(rows)[50:-60]
        equity = sum((after[2] / now[2] - 1) * now[0] / 10 for now, after in zip(rows, rows[1:]))
        got = study[symbol]
        assert (got["kept_rows"], got["n"]) == (len(rows), len(inner))
        same([got["r"], got["final_equity"]], [np.corrcoef(inner[:, 0], inner[:, 1])[0, 1], equity])
