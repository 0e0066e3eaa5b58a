"""Fetching from tables that stand for the exchange. All candles here are made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marketbars import schemas
from marketbars.operators import ingest
from marketbars.plans import fetching, upkeep
from marketbars.sources.store import TableStore

DAY = 86_400_000
CANDLES = "candle_id long, market string, symbol string, bar_interval string, opentime long, candle string"


def candle(day):
    return json.dumps([day * DAY, "1.0", "2.0", "0.50", str(day), "10.0", 7])


def exchange(spark, series, symbols=()):
    rows = [(1000 * k + i, market, symbol, "1d", day * DAY, text)
            for k, ((market, symbol), texts) in enumerate(series.items()) for i, (day, text) in enumerate(texts.items())]
    entries = [(i, "futures", json.dumps({"symbol": s, "status": "TRADING", "contractType": "PERPETUAL"})) for i, s in enumerate(symbols)]
    return fetching.Exchange(spark.createDataFrame(rows, CANDLES), spark.createDataFrame(entries, "entry_id long, market string, entry string"))


def stored(spark, root, responses=(), instruments=(), bars=()):
    store = TableStore(spark, root)
    for name, rows in (("instruments", instruments), ("daily_bars", bars), ("kline_responses", responses), ("exchange_info", ())):
        spark.createDataFrame(list(rows), schemas.TABLES[name]).write.parquet(store.path(name))
    return store


def landed(rid, cursor, days, market="futures", symbol="AUSDT", status=200):
    body = "[" + ",".join(candle(d) for d in days) + "]" if status == 200 else "busy"
    return (rid, 1, market, "klines", symbol, "1d", 1, cursor * DAY, "endTime", 500 if market == "futures" else 1000,
            dt.datetime(2025, 1, 1), status, body)


def test_resumed_walk_equals_an_unstopped_one(spark, scratch):
    days = {d: candle(d) for d in range(1, 1701)}
    days[1203] = json.dumps([1203 * DAY, 1.5, "2", "0.5", "1", "1"])  # not a candle: its open price is a number
    series = {("futures", "AUSDT"): days, ("spot", "AUSDT"): {d: candle(d) for d in range(1, 2501)}, ("futures", "BUSDT"): {d: candle(d) for d in range(1, 9)}}
    source = exchange(spark, series)
    # The futures walk stopped after two pages; BUSDT never got an answer; CUSDT got an empty one for what is missing.
    store = stored(spark, scratch, [landed(1, 1700, range(1201, 1701)), landed(2, 1201, range(702, 1202)),
                                    landed(5, 50, range(40, 51), symbol="CUSDT"), landed(6, 40, (), symbol="CUSDT"), landed(3, 8, (), symbol="BUSDT", status=502),
                                    landed(4, 2500, range(1501, 2501), market="spot")])
    rows = fetching.resume_backfill_fetch(spark, scratch, source).collect()
    assert {(r["market"], r["symbol"], r["cursor_ms"] // DAY, r["page_limit"]) for r in rows} == {
        ("futures", "AUSDT", 702, 500), ("futures", "AUSDT", 203, 500), ("futures", "AUSDT", 1, 500),
        ("futures", "BUSDT", 8, 500), ("futures", "BUSDT", 1, 500), ("spot", "AUSDT", 1501, 1000), ("spot", "AUSDT", 502, 1000)}
    history = {(r["symbol"], r["opentime"] // DAY): r["close"] for r in ingest.perp_history(store.read("kline_responses")).collect()}
    assert history == {("AUSDT", d): str(d) for d in range(1, 1700)} | {("BUSDT", d): str(d) for d in range(1, 8)} | {("CUSDT", d): str(d) for d in range(40, 50)}
    assert fetching.resume_backfill_fetch(spark, scratch, source).count() == 0
    ids = store.read("kline_responses").select("response_id")
    assert ids.distinct().count() == ids.count() == 13


def test_a_live_transport_resumes_over_landed_pages(spark, scratch):
    stored(spark, scratch, [landed(1, 9, range(7, 10)), landed(2, 5, range(3, 6))])

    def transport(url, params):
        end = params["endTime"] // 86_400_000
        return 200, "[" + ",".join(f'[{d * 86_400_000},"1","1","1","1","1"]' for d in range(max(end - 2, 1), end + 1)) + "]"

    rows = fetching.resume_backfill_fetch(spark, scratch, fetching.Exchange(transport=transport)).collect()
    assert sorted(r["cursor_ms"] // DAY for r in rows) == [1, 3]


def test_new_perpetuals_are_onboarded_once(spark, scratch):
    days = {d: candle(d) for d in range(1, 801)} | {5: '["x"]'}
    source = exchange(spark, {("futures", s): days for s in ("NEWUSDT", "OLDUSDT", "IDLEUSDT")}, ["NEWUSDT", "OLDUSDT", "IDLEUSDT", "EMPTYUSDT"])
    store = stored(spark, scratch, instruments=[(1, "OLDUSDT"), (7, "IDLEUSDT"), (5, "IDLEUSDT")], bars=[(1, DAY, "1", "1", "1", "1", "1")])
    rows = fetching.onboard_listed_perpetuals(spark, scratch, source, now_ms=800 * DAY).collect()
    expected = {d for d in range(1, 800) if d != 5}
    assert len(rows) == 2 * len(expected) and {r["opentime"] // DAY for r in rows if r["symbol"] == "NEWUSDT"} == expected
    assert {r["coin_id"] for r in rows if r["symbol"] == "IDLEUSDT"} == {5}
    assert store.read("daily_bars").count() == 1 + len(rows) and store.read("exchange_info").count() == 1
    assert {r["reason"] for r in store.read("kline_rejects").collect()} == {"bad_element"}
    assert fetching.onboard_listed_perpetuals(spark, scratch, source, now_ms=800 * DAY).count() == 0
    assert store.read("instruments").count() == 5 and store.read("daily_bars").count() == 1 + len(rows)


def test_holes_are_filled_inside_a_history(spark, scratch):
    bar = lambda coin, day: (coin, day * DAY, "9", "9", "9", "9", "9")
    store = stored(spark, scratch, instruments=[(1, "AUSDT"), (2, "AUSDT"), (3, "BUSDT"), (4, "AUSDT")],
                   bars=[bar(1, 2), bar(1, 2), bar(1, 6), bar(None, 4), bar(2, 3), bar(2, 4), bar(3, 1), bar(3, 9)])
    series = {("futures", "AUSDT"): {d: candle(d) for d in (1, 2, 3, 4, 6, 7)}, ("spot", "BUSDT"): {5: candle(5)}}
    source = exchange(spark, series)
    later = spark.createDataFrame([(9999, "futures", "AUSDT", "1d", 4 * DAY, json.dumps([4 * DAY, "5", "5", "5", "5", "5"]))], CANDLES)
    rows = upkeep.repair_bar_gaps(spark, scratch, source.candles.union(later)).collect()
    assert {(r["coin_id"], r["opentime"] // DAY, r["closeprice"]) for r in rows} == {(1, 3, "3"), (1, 4, "5")}
    assert upkeep.repair_bar_gaps(spark, scratch, source.candles).count() == 0 and store.read("daily_bars").count() == 10


def test_bars_by_year(spark, scratch):
    rows = [(None, 0, *"12345"), (3, 364 * DAY, *"12345"), (3, 364 * DAY, *"12345"), (2, 365 * DAY - 1, *"12345"), (1, 365 * DAY, *"12345"), (1, 800 * DAY, *"12345"), (9, -1, *"12345")]
    store = stored(spark, scratch, bars=rows)
    result = upkeep.partition_bar_table(spark, scratch)
    assert sorted(map(tuple, result.select(*schemas.DAILY_BARS.fieldNames()).collect()), key=str) == sorted(rows, key=str)
    assert {(r["opentime"], r["bar_year"]) for r in result.collect()} == {(0, 1970), (364 * DAY, 1970), (365 * DAY - 1, 1970), (365 * DAY, 1971), (800 * DAY, 1972), (-1, 1969)}
    again = upkeep.partition_bar_table(spark, scratch)
    assert again.exceptAll(result).count() == 0 == result.exceptAll(again).count()
    # Appends go to their year, and a read from a time on leaves earlier years alone.
    store.append("daily_bars", spark.createDataFrame([(5, 801 * DAY, *"12345")], schemas.DAILY_BARS))
    recent = store.read_bars_since(800 * DAY)
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert recent.count() == 2 and "PartitionFilters: [isnotnull(bar_year" in plan


def test_repeated_keys_parse_in_any_session(spark, scratch):
    body = '[{"a":1,"a":2},' + candle(3) + "," + candle(4) + "]"
    row = list(landed(1, 4, ()))
    row[-1] = body
    stored(spark, scratch, [tuple(row)])
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    assert [r["opentime"] for r in upkeep.perp_history(spark, scratch).collect()] == [3 * DAY]
    assert [tuple(r) for r in TableStore(spark, scratch).read("kline_rejects").collect()] == [(1, 0, "bad_element")]
    assert upkeep.parse_kline_pages(spark, scratch).count() == 2
    assert TableStore(spark, scratch).read("kline_rejects").select(F.count("*")).first()[0] == 1
