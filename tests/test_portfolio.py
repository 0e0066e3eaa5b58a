"""The portfolio, its results and the monthly universe, against plain loops on rows made up for the test."""

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import mean, stdev

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketbars import schemas
from marketbars.operators import portfolio, universe
from marketbars.plans import upkeep
from marketbars.sources.store import TableStore

DAY = 86_400_000
SIGNALS = "symbol string, ts timestamp, close double, signal double, sd double, next_day_returns double"
RESULTS = "ts timestamp, turnover double, portfolio_return double"


def day(i):
    return dt.datetime(2023, 12, 20) + dt.timedelta(days=i)


def test_weights_of_two_days_by_hand(spark):
    rows = [("A", day(0), 10.0, 5.0, 0.5, 0.1), ("B", day(0), 0.0, -10.0, 1.0, 0.1), ("A", day(1), None, 20.0, 0.5, 0.05), ("A", day(2), 4.0, 1.0, 0.5, None)]
    books = portfolio.daily_books(spark.createDataFrame(rows, SIGNALS))
    got = {(r["symbol"], (r["ts"] - day(0)).days): r["weight"] for r in portfolio.positions(books).collect()}
    # In units of 0.2 / 190: bases 5, -5, 40 and 2; base returns 0 and 2, whose deviation is the square root of 2.
    unit = 0.2 / 19 / math.sqrt(2)
    assert got == pytest.approx({("A", 0): 5 * unit, ("B", 0): -5 * unit, ("A", 1): 40 * unit, ("A", 2): 2 * unit})
    days = [tuple(r)[1:] for r in portfolio.daily_results(books).orderBy("ts").collect()]
    # A grows by 35 and B leaves on the second day; the third has no return yet.
    expected = [(2, 10 * unit, 10 * unit, 0.0, 0.0, 0.0), (1, 40 * unit, 40 * unit, 2 * unit, 2 * unit, 0.0), (1, 2 * unit, 38 * unit, None, 2 * unit, 0.0)]
    for d, e in zip(days, expected):
        assert d[:3] == pytest.approx(e[:3]) and d[4:] == pytest.approx(e[4:]) and (d[3] is None if e[3] is None else d[3] == pytest.approx(e[3]))


def test_one_day_has_no_scale(spark):
    books = portfolio.daily_books(spark.createDataFrame([("A", day(0), 1.0, 5.0, 0.5, 0.1)], SIGNALS))
    assert portfolio.positions(books).first()["weight"] is None


def test_summary_equals_a_plain_loop(spark):
    rng = random.Random(2)
    rows = [(day(i), rng.random(), None if i % 50 == 3 else rng.gauss(0, 0.02)) for i in range(800)]
    got = {r["year"]: tuple(r)[1:] for r in portfolio.summary(spark.createDataFrame(rows, RESULTS)).collect()}
    assert set(got) == {None, 2023, 2024, 2025, 2026}
    for year, found in got.items():
        kept = [(t, r) for ts, t, r in rows if r is not None and year in (None, ts.year)]
        total = high = fall = 0.0
        for _, r in kept:
            total += r
            high, fall = max(high, total), max(fall, high - total)
        sd = stdev(r for _, r in kept)
        assert found == pytest.approx((len(kept), total, 19 * sd, 19 * mean(r for _, r in kept) / sd, fall, mean(t for t, _ in kept)))
    single = portfolio.summary(spark.createDataFrame([(day(0), 1.0, -0.5)], RESULTS)).filter("year is null").first()
    assert tuple(single) == (None, 1, -0.5, None, None, 0.5, 1.0)


def test_risk_shares_add_up(spark):
    rng = random.Random(4)
    rows = [(s, day(i), 1.0, rng.uniform(-20, 20), 0.05, rng.gauss(0, 0.05)) for i in range(40) for s in "ABC" if rng.random() < 0.8]
    books = portfolio.daily_books(spark.createDataFrame(rows, SIGNALS))
    results = {(r["ts"], r["symbol"]): r["weight"] * r["ret"] for r in portfolio.positions(books).collect()}
    days = sorted({ts for ts, _ in results})
    total = np.array([sum(results.get((d, s), 0.0) for s in "ABC") for d in days])
    got = {r["symbol"]: r for r in portfolio.risk_contributions(books).filter("year is null").collect()}
    for s in "ABC":
        own = np.array([results.get((d, s), 0.0) for d in days])
        assert got[s]["volatility"] == pytest.approx(own.std(ddof=1) * 19)
        assert got[s]["risk_share"] == pytest.approx(np.cov(own, total)[0, 1] / total.var(ddof=1))
    assert sum(r["risk_share"] for r in got.values()) == pytest.approx(1)


def bars(n_days, rng):
    """Stored bars of eight coins from 2022 on; the first one is stored twice a day."""
    start, rows = 18_993 * DAY, []
    for coin in range(8):
        for i in range(coin * 40, n_days - (300 if coin == 7 else 0)):
            low = rng.uniform(1, 2)
            row = (coin, start + i * DAY, "1.5", f"{low * rng.uniform(1, 1.1):.8f}", f"{low:.8f}", "1.5", f"{rng.uniform(1, 100):.8f}")
            rows += [row] * (1 + (coin == 0))
    return rows


@pytest.fixture(scope="module")
def coins(spark):
    return spark.createDataFrame([(i, f"C{i}USDT") for i in range(8)], schemas.INSTRUMENTS)


def test_universe_knows_only_the_past(spark, coins):
    rows = bars(700, random.Random(1))
    frame = spark.createDataFrame(rows, schemas.DAILY_BARS)
    whole = {(r["month"], r["symbol"]): tuple(r)[2:] for r in universe.monthly_universe(frame, coins).collect()}
    cut = dt.date(2023, 7, 1)
    earlier = frame.filter(F.col("opentime") < (cut - dt.date(1970, 1, 1)).days * DAY)
    until = {(r["month"], r["symbol"]): tuple(r)[2:] for r in universe.monthly_universe(earlier, coins).collect()}
    assert until == {k: v for k, v in whole.items() if k[0] <= cut} and len(until) > 10
    value = defaultdict(dict)
    for coin, opentime, *_, volume in rows:
        value[f"C{coin}USDT"][opentime] = 1.5 * float(volume)
    means = {}
    for (month, symbol), (n, mean_value, _) in whole.items():
        past = [v for t, v in value[symbol].items() if t < (month - dt.date(1970, 1, 1)).days * DAY]
        assert n == len(past) >= 365 and mean_value == pytest.approx(mean(past))
        means.setdefault(month, {})[symbol] = mean_value
    month = max(m for m, v in means.items() if len(v) == 7)
    edges = np.percentile(list(means[month].values()), [25, 50, 75])
    assert all(whole[month, s][2] == f"Q{1 + sum(e < v for e in edges)}" for s, v in means[month].items())


def test_costs_of_a_pair_by_hand(spark, coins):
    rows = [(1, 0, "1", "1.10", "1.00", "1", "1"), (1, DAY, "1", "1.21", "1.10", "1", "1"), (1, 3 * DAY, "1", "1.3", "1.0", "1", "1"), (1, 4 * DAY, "1", "1", "1", "1", "1")]
    got = universe.trading_costs(spark.createDataFrame(rows, schemas.DAILY_BARS), coins).collect()
    assert [tuple(r) for r in got] == [("C1USDT", dt.date(1970, 1, 1), 1, 0.0)]  # a trend, no spread
    rows[1] = (1, DAY, "1", "1.10", "1.00", "1", "1")
    x, k = math.log(1.1), 3 - 2 * math.sqrt(2)
    a = (2 * x - math.sqrt(2) * x) / k - x / math.sqrt(k)
    got = universe.trading_costs(spark.createDataFrame(rows, schemas.DAILY_BARS), coins).first()
    assert got["cost"] == pytest.approx((math.exp(a) - 1) / (math.exp(a) + 1)) and got["cost"] > 0


def test_value_edges_grow_by_month(spark, scratch, coins):
    rows = bars(700, random.Random(3))
    store = TableStore(spark, scratch)
    split = 18_993 * DAY + 500 * DAY
    coins.write.parquet(store.path("instruments"))
    spark.createDataFrame([r for r in rows if r[1] < split], schemas.DAILY_BARS).write.parquet(store.path("daily_bars"))
    upkeep.partition_bar_table(spark, scratch)
    upkeep.traded_value_edges(spark, scratch)
    months = store.read("monthly_value_sketches").count()
    store.append("daily_bars", spark.createDataFrame([r for r in rows if r[1] >= split], schemas.DAILY_BARS))
    got = upkeep.traded_value_edges(spark, scratch).collect()
    # The month of the split got a second sketch, over all its bars; earlier ones none.
    assert store.read("monthly_value_sketches").count() == 1 + sum(r["period"] == "month" for r in got) > months
    values = sorted({(c, t): 1.5 * float(v) for c, t, *_, v in rows}.values())
    total = next(r for r in got if r["period"] == "all")
    assert total["bars"] == len(values) == sum(r["bars"] for r in got if r["period"] == "year") == sum(r["bars"] for r in got if r["period"] == "month")
    for q, edge in ((0.25, total["q25"]), (0.5, total["q50"]), (0.75, total["q75"])):
        below = sum(v < edge for v in values)
        assert abs(below - q * len(values)) <= 0.01 * len(values) + 1


def test_walk_forward_equals_a_plain_loop(spark):
    rng, names, start = random.Random(6), "ABC", dt.datetime(2023, 1, 20)
    days = [start + dt.timedelta(days=i) for i in range(90)]
    rows = []
    for i, ts in enumerate(days):
        for s in names:
            signal = None if rng.random() < 0.1 else rng.uniform(-20, 20)
            rows.append((s, ts, signal, 0.05, rng.gauss(0, 0.05) if ts != days[-1] else None, s != "C" and not 60 <= i < 63))
    costs = {("A", dt.date(2023, 1, 1)): 0.001, ("A", dt.date(2023, 3, 1)): 0.005, ("B", dt.date(2023, 2, 1)): 0.002}
    frame = spark.createDataFrame(rows, "symbol string, ts timestamp, signal double, sd double, next_day_returns double, tradable boolean")
    charged = spark.createDataFrame([(*k, v) for k, v in costs.items()], "symbol string, month date, cost double")
    got = portfolio.results_after_costs(portfolio.walk_forward_books(frame, warm_up=20), charged).orderBy("ts").collect()
    past, before, equity, expected = [], {}, 0.0, []
    for ts in days:
        held = {s: (x * 0.2 / (10 * 0.05 * 19), r) for s, t, x, _, r, ok in rows if t == ts and ok and x is not None}
        scale = 0.2 / (19 * stdev(past)) / max(len(held), 1) if len(past) >= 20 else None
        weights = {s: b * scale for s, (b, _) in held.items()} if scale else {}
        moved = {s: abs(weights.get(s, 0) - before.get(s, 0)) for s in names}
        price = {s: max(((m, c) for (n, m), c in costs.items() if n == s and m < ts.date().replace(day=1)), default=(None, 0.0))[1] for s in names}
        paid = sum(moved[s] * price[s] for s in names)
        gross = None if ts == days[-1] else sum(w * held[s][1] for s, w in weights.items())
        equity += 0 if gross is None else gross - paid
        if weights or expected:
            expected.append((ts, len(weights), sum(moved.values()), gross, paid, None if gross is None else gross - paid, equity))
        before = weights
        if held and ts != days[-1]:
            past.append(sum(b * r for b, r in held.values()) / len(held))
    assert len(got) == len(expected) and {r["positions"] for r in got} == {0, 1, 2}
    for r, e in zip(got, expected):
        assert [v is None for v in r] == [v is None for v in e] and r["ts"] == e[0]
        assert [v for v in r[1:] if v is not None] == pytest.approx([v for v in e[1:] if v is not None], abs=1e-12)
