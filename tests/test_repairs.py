"""Wide prices, perfect correlations, strict JSON bodies, tier edges and page walks, on invented rows."""

import json

import pytest
from pyspark.sql import functions as F

from marketbars import schemas
from marketbars.functions.candles import parse_body
from marketbars.functions.columns import exact_product, price_double
from marketbars.operators.universe import _label
from marketbars.plans import fetching, upkeep
from marketbars.sources.exchange import Endpoints, walk_backward
from marketbars.sources.store import TableStore


def test_prices_of_any_size_are_kept(spark):
    row = spark.createDataFrame([("400000000000000000.5", "2"), ("123456789.12345678", "0.00000001")], "p string, v string") \
        .select(price_double("p"), exact_product("p", "v")).collect()
    assert row[0][0] == 4e17 and row[0][1] == 8e17
    assert row[1][1] == pytest.approx(1.2345678912345678, rel=1e-14)


def test_only_one_whole_json_value_counts(spark):
    bodies = ["[1]", "[1] x", "[1][2]", "[1]],[2", "1,2", "", None, '{"a":1}', "["]
    got = spark.createDataFrame([(b,) for b in bodies], "b string").select(parse_body("b").cast("string").isNotNull()).collect()
    assert [g[0] for g in got] == [True, False, False, False, False, False, False, True, False]


def test_value_above_the_top_edge_is_in_the_top_tier(spark):
    row = spark.createDataFrame([(4.0000001, [0.0, 1.0, 2.0, 3.0, 4.0])], "v double, e array<double>")
    assert row.select(_label("v", "e", ["Q1", "Q2", "Q3", "Q4"], merge=False)).first()[0] == "Q4"


def test_malformed_first_candle_does_not_end_a_walk():
    def candle(t):
        return [t, "1", "1", "1", "1", "1"]

    pages = {30: [["bad"], candle(20), candle(30)], 20: [candle(10), candle(20)], 10: [candle(10)]}
    row = dict(cursor_ms=30, page_limit=3, symbol="AUSDT", bar_interval="1d", market="futures")
    found = walk_backward(row, lambda url, params: (200, json.dumps(pages[params["endTime"]])), Endpoints(), 1)
    assert [p["cursor_ms"] for p in found] == [30, 20, 10]


def test_requests_are_answered_from_tables_of_candles_and_symbols(spark, scratch):
    day, store = 86_400_000, TableStore(spark, scratch)
    for name, schema in schemas.TABLES.items():
        store.create(name, schema)
    store.append("instruments", spark.createDataFrame([(1, "OLDUSDT")], "id long, symbol string"))
    store.append("daily_bars", spark.createDataFrame([(1, 1198 * day, *["1"] * 5)], schemas.DAILY_BARS))
    candles = [(i, "futures", s, "1d", i * day, json.dumps([i * day, "1", "1", "1", "1", "1"]))
               for s in ("OLDUSDT", "NEWUSDT") for i in range(1, 1201)]
    entries = [(i, "futures", json.dumps({"symbol": s, "status": "TRADING", "contractType": "PERPETUAL"}))
               for i, s in enumerate(["OLDUSDT", "NEWUSDT", "EMPTYUSDT"])]
    rows = fetching.fetch_exchange_pages(spark, scratch, fetching.Exchange(
        candles=spark.createDataFrame(candles, "candle_id long, market string, symbol string, bar_interval string, opentime long, candle string"),
        symbols=spark.createDataFrame(entries, "entry_id long, market string, entry string"))).collect()
    pages = {s: [json.loads(r["body"]) for r in sorted(rows, key=lambda r: r["page_no"]) if r["symbol"] == s] for s in ("OLDUSDT", "NEWUSDT", "EMPTYUSDT")}
    assert [c[0] // day for c in pages["OLDUSDT"][0]] == [1198, 1199, 1200] and pages["EMPTYUSDT"] == [[]]
    assert {c[0] // day for p in pages["NEWUSDT"] for c in p} == set(range(1, 1201)) and len(pages["NEWUSDT"][0]) == 500
    assert store.read("kline_responses").count() == len(rows)
    assert len(json.loads(store.read("exchange_info").first()["body"])["symbols"]) == 3


def test_stored_bars_take_the_final_candles_values(spark, scratch):
    day, store = 86_400_000, TableStore(spark, scratch)
    store.create("daily_bars", schemas.DAILY_BARS)
    store.create("instruments", schemas.INSTRUMENTS)
    store.append("instruments", spark.createDataFrame([(1, "AUSDT"), (2, "AUSDT"), (3, "BUSDT")], schemas.INSTRUMENTS))
    right, still_open = ["1.50", "2", "1", "1.5", "10"], ["1.5", "1.7", "1", "1.6", "4"]
    stored = [(1, day, *right), (1, day, *still_open), (1, day, *still_open), (2, day, *right), (2, 2 * day, *still_open),
              (1, 3 * day, *still_open), (3, day, *still_open), (None, day, *still_open), (9, day, *still_open), (2, 4 * day, "x", "2", "1", "1.5", "10")]
    store.append("daily_bars", spark.createDataFrame(stored, schemas.DAILY_BARS))
    candles = spark.createDataFrame([(i, "futures", "AUSDT", "1d", t * day, json.dumps([t * day, *values])) for i, (t, values) in enumerate([
        (1, ["9", "9", "9", "9", "9"]), (1, ["1.5", "2.0", "1", "1.500", "10"]), (2, right), (3, right), (4, right), (5, right)])],
        "candle_id long, market string, symbol string, bar_interval string, opentime long, candle string")
    fix = lambda: upkeep.reconcile_stored_bars(spark, scratch, candles.filter(F.col("opentime") != 4 * day), now_ms=3 * day)
    got = {tuple(r)[:3]: list(r)[3:] for r in fix().collect()}
    # The third day has not ended; the latest candle of the first day counts.
    assert got == {(1, day, 2): ["1.5", "2.0", "1", "1.500", "10"], (2, 2 * day, 1): right}
    expected = [(1, day, *right)] + [(1, day, "1.5", "2.0", "1", "1.500", "10")] * 2 + [stored[3], (2, 2 * day, *right), *stored[5:]]
    assert sorted(map(tuple, store.read("daily_bars").collect()), key=str) == sorted(expected, key=str)
    assert fix().count() == 0
    upkeep.partition_bar_table(spark, scratch)
    text = upkeep.reconcile_stored_bars(spark, scratch, candles, now_ms=5 * day).collect()
    assert {tuple(r)[:3] for r in text} == {(1, 3 * day, 1), (2, 4 * day, 1)} and store.by_year("daily_bars")
