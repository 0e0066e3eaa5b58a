"""Every job against its SQL statement, run by DuckDB over the same tables.

Writing jobs run on a copy of the tables, since they append to them.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from marketbars.plans import catalog, ingest, research, universe, upkeep
from marketbars.plans.sql import all_queries
from marketbars.streaming import decode, update
from tests.conftest import data_root
from tests.frames import assert_same_rows

TABLES = ("instruments", "daily_bars", "kline_responses", "exchange_info")


def _stage(spark, data_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLES:
        spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")) \
            .write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def _staged(job):
    return lambda spark, d: job(spark, _stage(spark, d))


def _decode_stream(spark, d):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return decode.kline_decode_stream(spark, os.path.join(d, "kline_responses.parquet"),
                                      f"{root}/bars", f"{root}/rejects", f"{root}/cp")


def _update_stream(spark, d):
    root = _stage(spark, d)
    return update.update_daily_bars_stream(spark, root, f"{root}/_cp")


_GROUPS = [
    (catalog, ["latest_bars", "history_summary", "duplicate_bars", "min_history_coins", "bars_with_symbols",
               "decode_bars", "usdt_instruments", "high_water_marks", "list_instruments", "audit_bar_tables"]),
    (universe, ["quote_volume", "average_quote_volume", "liquidity_tiers", "load_usdt_bars_with_volume",
                "sharpe_by_liquidity_tier"]),
    (research, ["load_usdt_panel", "load_all_usdt_panel", "aligned_usdt_panel", "symbol_series", "trim_series", "daily_returns",
                "rolling_close_channel", "bollinger_bands", "donchian_channel", "ema_lines",
                "ema_crossover_forecast", "ema_forecast_table", "breakout_forecast",
                "bollinger_momentum_forecast", "band_positions", "bollinger_lookback_sweep",
                "universe_forecast_panel", "vol_target_units", "forecast_position_units", "strategy_returns",
                "annualized_volatility", "mean_abs_forecast", "sharpe_ratio", "breakout_sharpe",
                "forecast_return_correlation", "quantile_buckets", "returns_by_forecast_decile", "qq_pairs",
                "equity_curve", "ema_crossover_report", "bollinger_forward_study", "channel_study",
                "forecast_sharpe_table", "lookback_sweep_sharpe"]),
    (ingest, ["parse_kline_pages", "kline_rejects", "drop_open_bar", "page_bounds", "perp_history",
              "spot_history", "resume_backfill", "active_perpetuals", "active_spot_pairs"]),
]
JOBS = {name: getattr(module, name) for module, names in _GROUPS for name in names}
JOBS.update({name: _staged(getattr(upkeep, name)) for name in [
    "setup_bar_tables", "register_instruments", "append_bars", "backfill_new_perpetuals", "update_daily_bars",
    "dedupe_daily_bars", "refresh_forecasts_after_update"]})
JOBS["kline_decode_stream"] = _decode_stream
JOBS["update_daily_bars_stream"] = _update_stream

SQL = all_queries()
DATASETS = [d for d in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_root(), d))]


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request):
    path = os.path.join(data_root(), request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    yield path, con
    con.close()


def test_every_statement_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, dataset, name):
    path, con = dataset
    actual = JOBS[name](spark, path).toPandas()
    expected = con.sql(SQL[name]).df()
    assert_same_rows(actual, expected)


def test_liquidity_tiers_fail_on_tied_edges(spark, scratch):
    from marketbars.operators import universe as U

    df = spark.createDataFrame([("A", 1.0), ("B", 1.0), ("C", 1.0), ("D", 2.0)], "symbol string, usdt_volume double")
    with pytest.raises(Exception):
        U.liquidity_tiers(df).collect()
    approx = {r.symbol: r.volume_quantile for r in U.approx_liquidity_tiers(df).collect()}
    assert approx["D"] >= approx["A"]
