"""Shapes of the physical plans: pushdown, pruning, no row-at-a-time Python,
no unpartitioned windows over bars, one scan of the bar table per panel."""

from marketbars.plans import catalog, ingest, research, universe


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_quote_filter_and_columns_reach_the_scan(spark, small_dir):
    text = plan(catalog.usdt_instruments(spark, small_dir))
    assert "StringEndsWith(symbol,USDT)" in text
    text = plan(catalog.high_water_marks(spark, small_dir))
    assert "ReadSchema: struct<coin_id:bigint,opentime:bigint>" in text


def test_no_row_at_a_time_python(spark, small_dir):
    for df in (research.ema_crossover_report(spark, small_dir), ingest.perp_history(spark, small_dir),
               universe.liquidity_tiers(spark, small_dir)):
        text = plan(df)
        assert "BatchEvalPython" not in text
        assert "ArrowEvalPython" not in text


def test_windows_are_partitioned_by_symbol(spark, small_dir):
    text = plan(research.channel_study(spark, small_dir))
    for line in text.splitlines():
        if "Window [" in line:
            assert "[symbol" in line, line


def test_panel_alignment_needs_no_join(spark, small_dir):
    text = plan(research.daily_returns(spark, small_dir))
    scans = [line for line in text.splitlines() if "FileScan" in line and "daily_bars.parquet" in line]
    # Once for the panel and once for its calendar, which reuses the panel's shuffle when it runs.
    assert len(scans) == 2
    assert "SortMergeJoin" not in text and "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert all("highprice" not in line for line in scans)


def test_page_level_facts_need_no_shuffle(spark, small_dir):
    text = plan(ingest.page_bounds(spark, small_dir))
    assert "hashpartitioning" not in text


def test_calendar_reuses_the_panel_shuffle(spark, small_dir):
    df = research.daily_returns(spark, small_dir)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in final
    assert "ReusedExchange" in final


def test_volatility_runs_no_python(spark, small_dir):
    assert "InPandas" not in plan(research.annualized_volatility(spark, small_dir))
