"""Candle pages, rejects, history stitching, instrument lists and the
table-maintenance jobs, on small pages built here.

All exchange bodies below are made up for the test.
"""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from marketbars import schemas
from marketbars.operators import ingest, tables
from marketbars.plans import upkeep
from marketbars.sources.store import TableStore

DAY = 86_400_000
T0 = 1_700_000_000_000 - (1_700_000_000_000 % DAY)
FETCHED = dt.datetime(2025, 9, 30, 1, 0, 0)


def candle(t, close="1.5"):
    return [t, "1.0", "2.0", "0.5", close, "10.0", t + DAY - 1, "15.0", 3, "5.0", "7.5", "0"]


def response(rid, body, status=200, symbol="AAAUSDT", market="futures", interval="1d",
             kind="endTime", cursor=0, page_no=1, limit=500, fetched=FETCHED):
    return (rid, 1, market, "klines", symbol, interval, page_no, cursor, kind, limit, fetched, status, body)


def responses(spark, rows):
    return spark.createDataFrame(rows, schemas.KLINE_RESPONSES)


def test_extra_fields_are_ignored(spark):
    df = responses(spark, [response(1, '[[1,"1.0","2","0.5","1.5","10",9]]')])
    rows = ingest.parse_kline_pages(df).collect()
    assert [(r.pos, r.opentime, r.open, r.close, r.volume) for r in rows] == [(0, 1, "1.0", "1.5", "10")]
    assert ingest.kline_rejects(df).count() == 0


def test_malformed_elements_are_rejected(spark):
    body = '[[2,1.0,"2","0.5","1.5","10"],[3,"1"],["4","1","2","0.5","1.5","10"],[1.5,"1","2","3","4","5"],null]'
    df = responses(spark, [response(1, body)])
    assert ingest.parse_kline_pages(df).count() == 0
    rejects = sorted((r.pos, r.reason) for r in ingest.kline_rejects(df).collect())
    assert rejects == [(i, "bad_element") for i in range(5)]


@pytest.mark.parametrize("status,body,reason", [
    (400, '{"code":-1121,"msg":"Invalid symbol."}', "http_status"),
    (200, "<html><body>502</body></html>", "not_json"),
    (200, '{"code":-1,"msg":"x"}', "not_array"),
    (200, '[[1,"1","2","0.5","1.5","1"]', "not_json"),
    (None, None, "no_answer"),
])
def test_whole_responses_are_rejected_with_a_reason(spark, status, body, reason):
    df = responses(spark, [response(1, body, status=status)])
    assert ingest.parse_kline_pages(df).count() == 0
    assert [(r.pos, r.reason) for r in ingest.kline_rejects(df).collect()] == [(None, reason)]


def test_empty_page_is_neither_bars_nor_reject(spark):
    df = responses(spark, [response(1, "[]")])
    assert ingest.parse_kline_pages(df).count() == 0
    assert ingest.kline_rejects(df).count() == 0


def test_drop_open_bar_and_page_bounds(spark):
    body = json.dumps([candle(T0), candle(T0 + DAY), [1, "x"], candle(T0 + 2 * DAY)])
    df = responses(spark, [response(1, body), response(2, json.dumps([candle(T0)]))])
    pages = ingest.parse_pages(df)
    kept = ingest.accepted_candles(pages, drop_last=True).collect()
    assert sorted((r.response_id, r.pos) for r in kept) == [(1, 0), (1, 1)]
    klines = ingest.parse_kline_pages(df)
    assert sorted((r.response_id, r.pos) for r in ingest.drop_open_bar(klines).collect()) == [(1, 0), (1, 1)]
    bounds = {r.response_id: r for r in ingest.page_bounds(df).collect()}
    assert (bounds[1].first_opentime, bounds[1].last_opentime, bounds[1].bars, bounds[1].elements) == \
        (T0, T0 + 2 * DAY, 3, 4)
    assert bounds[2].bars == 1


def _walk(spark, size=3):
    """Backward walk of 3-bar pages: (t4,t5,t6), (t2,t3,t4), (t0,t1,t2), (t0)."""
    t = [T0 + i * DAY for i in range(7)]
    pages = [[t[4], t[5], t[6]], [t[2], t[3], t[4]], [t[0], t[1], t[2]], [t[0]]]
    cursors = [t[6] + 1, t[4], t[2], t[0]]
    rows = [response(i + 1, json.dumps([candle(x) for x in p]), cursor=c, page_no=i + 1, limit=size)
            for i, (p, c) in enumerate(zip(pages, cursors))]
    return rows, t


def test_backfill_walk_stitches_each_bar_once(spark):
    rows, t = _walk(spark)
    # The second page fetched twice; the later fetch wins.
    retry = list(rows[1])
    retry[0], retry[10] = 10, FETCHED + dt.timedelta(minutes=5)
    retry[12] = json.dumps([candle(t[2], "9.9"), candle(t[3], "9.9"), candle(t[4], "9.9")])
    df = responses(spark, rows + [tuple(retry), response(11, None, status=None, cursor=t[0], page_no=5)])
    hist = ingest.perp_history(df).orderBy("opentime").collect()
    assert [r.opentime for r in hist] == t[:6]
    assert [r.close for r in hist if r.opentime in (t[2], t[3])] == ["9.9", "9.9"]
    walk = ingest.resume_points(df).first()
    assert walk.complete and walk.good_pages == 4 and walk.resume_cursor_ms is None


def test_unfinished_walk_resumes_at_its_earliest_page(spark):
    rows, t = _walk(spark)
    walk = ingest.resume_points(responses(spark, rows[:2])).first()
    assert not walk.complete and walk.resume_cursor_ms == t[2] and walk.good_pages == 2
    failed = ingest.resume_points(responses(spark, [response(1, None, status=502)])).first()
    assert (failed.good_pages, failed.complete, failed.resume_cursor_ms) == (0, False, None)


def test_spot_history_keeps_extra_fields(spark):
    body = json.dumps([candle(T0), candle(T0 + DAY)])
    df = responses(spark, [response(1, body, market="spot", limit=1000)])
    row = ingest.spot_history(df).first()
    assert row.opentime == T0
    assert row.extra == [str(T0 + DAY - 1), "15.0", "3", "5.0", "7.5", "0"]


def _info(spark, rows):
    return spark.createDataFrame(rows, schemas.EXCHANGE_INFO)


def test_active_perpetuals_filter(spark):
    entries = [
        {"symbol": "AAAUSDT", "status": "TRADING", "contractType": "PERPETUAL"},
        {"symbol": "BBBUSDT", "status": "SETTLING", "contractType": "PERPETUAL"},
        {"symbol": "CCCUSDT_250926", "status": "TRADING", "contractType": "CURRENT_QUARTER"},
        {"symbol": "DDDUSDT", "contractType": "PERPETUAL"},
        {"symbol": "", "status": "TRADING", "contractType": "PERPETUAL"},
        {"symbol": 5, "status": "TRADING", "contractType": "PERPETUAL"},
        {"symbol": "AAAUSDT", "status": "TRADING", "contractType": "PERPETUAL"},
        "not an object",
    ]
    old = {"symbols": [{"symbol": "OLDUSDT", "status": "TRADING", "contractType": "PERPETUAL"}]}
    rows = [(1, "futures", FETCHED, 200, json.dumps({"serverTime": 1, "symbols": entries})),
            (2, "futures", FETCHED - dt.timedelta(days=1), 200, json.dumps(old)),
            (3, "futures", FETCHED + dt.timedelta(hours=1), 429, '{"code":-1003,"msg":"x"}')]
    assert [r.symbol for r in ingest.active_perpetuals(_info(spark, rows)).collect()] == ["AAAUSDT"]


def test_active_spot_pairs(spark):
    entries = [{"symbol": "AAAUSDT", "status": "TRADING", "baseAsset": "AAA", "quoteAsset": "USDT"},
               {"symbol": "BBBUSDT", "status": "BREAK", "baseAsset": "BBB", "quoteAsset": "USDT"},
               {"symbol": "CCCUSDT", "status": "TRADING", "baseAsset": "CCC"}]
    rows = [(1, "spot", FETCHED, 200, json.dumps({"symbols": entries}))]
    out = [tuple(r) for r in ingest.active_spot_pairs(_info(spark, rows)).collect()]
    assert out == [("AAAUSDT", "AAA", "USDT")]


def _store(spark, scratch, bars, instruments=(("AAAUSDT", 1),), klines=(), info=()):
    store = TableStore(spark, scratch)
    spark.createDataFrame([(i, s) for s, i in instruments], schemas.INSTRUMENTS) \
        .write.parquet(store.path("instruments"))
    spark.createDataFrame(list(bars), schemas.DAILY_BARS).write.parquet(store.path("daily_bars"))
    spark.createDataFrame(list(klines), schemas.KLINE_RESPONSES).write.parquet(store.path("kline_responses"))
    spark.createDataFrame(list(info), schemas.EXCHANGE_INFO).write.parquet(store.path("exchange_info"))
    return store


def bar(coin, t, close="1.5"):
    return (coin, t, "1.0", "2.0", "0.5", close, "10.0")


@pytest.mark.parametrize("hold_back,expected", [(0, [1, 2, 3, 4]), (1, [1, 2, 3])])
def test_update_from_marks(spark, scratch, hold_back, expected):
    t = [T0 + i * DAY for i in range(6)]
    page = response(1, json.dumps([candle(x) for x in t]), kind="startTime", cursor=t[0])
    store = _store(spark, scratch, [bar(1, t[0])], klines=[page])
    out = upkeep.update_daily_bars(spark, scratch, hold_back=hold_back)
    assert sorted(r.opentime for r in out.collect()) == [t[i] for i in expected]
    again = upkeep.update_daily_bars(spark, scratch, hold_back=hold_back)
    assert again.count() == 0
    assert store.read("daily_bars").count() == 1 + len(expected)


@pytest.mark.parametrize("body", ["[]", None])
def test_update_with_nothing_new(spark, scratch, body):
    t0 = T0
    page_body = body if body is not None else json.dumps([candle(t0)])
    page = response(1, page_body, kind="startTime", cursor=t0)
    _store(spark, scratch, [bar(1, t0)], klines=[page])
    assert upkeep.update_daily_bars(spark, scratch).count() == 0


def test_append_is_idempotent_and_checks_symbols(spark, scratch):
    store = _store(spark, scratch, [bar(1, T0)])
    stitched = spark.createDataFrame(
        [("AAAUSDT", T0 + i * DAY, "1", "2", "0.5", "1.5", "10") for i in range(3)],
        "symbol string, opentime long, open string, high string, low string, close string, volume string")
    assert upkeep.append(store, stitched).count() == 2
    assert upkeep.append(store, stitched).count() == 0
    unknown = stitched.withColumn("symbol", F.lit("ZZZUSDT"))
    before = store.read("daily_bars").count()
    with pytest.raises(tables.UnknownSymbolError):
        upkeep.append(store, unknown)
    assert store.read("daily_bars").count() == before


def test_register_new_perpetuals(spark, scratch):
    entries = [{"symbol": s, "status": "TRADING", "contractType": "PERPETUAL"}
               for s in ("AAAUSDT", "NEWAUSDT", "NEWBUSDT")]
    info = [(1, "futures", FETCHED, 200, json.dumps({"symbols": entries}))]
    store = _store(spark, scratch, [bar(7, T0)], instruments=(("AAAUSDT", 7),), info=info)
    new = sorted(tuple(r) for r in upkeep.register_instruments(spark, scratch).collect())
    assert new == [(8, "NEWAUSDT"), (9, "NEWBUSDT")]
    assert upkeep.register_instruments(spark, scratch).count() == 0
    assert store.read("instruments").count() == 3


def test_history_threshold(spark, scratch):
    from marketbars.operators.panel import min_history

    bars = [bar(1, T0 + i * DAY) for i in range(364)] + [bar(2, T0 + i * DAY) for i in range(365)]
    df = spark.createDataFrame(bars, schemas.DAILY_BARS)
    assert [r.coin_id for r in min_history(df, 365).collect()] == [2]


def test_dedupe_keeps_the_closed_bar_and_is_idempotent(spark, scratch):
    rows = [bar(1, T0), bar(1, T0), (1, T0, "1.0", "2.0", "0.5", "1.2", "4.0"),
            (1, T0 + DAY, "1.0", "2.0", "0.5", "1.5", "10.0"), (1, T0 + DAY, "1.00", "2.0", "0.5", "1.5", "10.0"),
            (None, T0, "1", "1", "1", "1", "1")]
    store = _store(spark, scratch, rows)
    kept = sorted((r.opentime, r.openprice, r.closeprice) for r in upkeep.dedupe_daily_bars(spark, scratch).collect())
    assert kept == [(T0, "1.0", "1.5"), (T0 + DAY, "1.0", "1.5")]
    again = sorted((r.opentime, r.openprice, r.closeprice) for r in upkeep.dedupe_daily_bars(spark, scratch).collect())
    assert again == kept
    assert store.read("daily_bars").count() == 2
    assert os.path.exists(os.path.join(scratch, "daily_bars.parquet"))


def test_setup_leaves_existing_tables(spark, scratch):
    store = _store(spark, scratch, [bar(1, T0)])
    report = upkeep.setup_bar_tables(spark, scratch).orderBy("table_name", "position").collect()
    assert [(r.table_name, r.column_name, r.data_type, r.nullable) for r in report][:3] == \
        [("daily_bars", "coin_id", "BIGINT", True), ("daily_bars", "opentime", "BIGINT", False),
         ("daily_bars", "openprice", "STRING", False)]
    assert store.read("daily_bars").count() == 1
    fresh = os.path.join(scratch, "fresh")
    upkeep.setup_bar_tables(spark, fresh)
    assert TableStore(spark, fresh).read("instruments").count() == 0


def test_single_file_tables_are_read_only(spark, scratch):
    from marketbars.sources.store import TableStore

    src = os.path.join(scratch, "staging")
    spark.createDataFrame([bar(1, T0)], schemas.DAILY_BARS).coalesce(1).write.parquet(src)
    part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    os.link(os.path.join(src, part), os.path.join(scratch, "daily_bars.parquet"))
    store = TableStore(spark, scratch)
    assert store.read("daily_bars").count() == 1
    with pytest.raises(ValueError):
        store.append("daily_bars", store.read("daily_bars"))
