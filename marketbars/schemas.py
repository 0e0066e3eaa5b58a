"""Declared schemas of the stored and landed tables."""

from pyspark.sql import types as T

INSTRUMENTS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("symbol", T.StringType(), False),
])

DAILY_BARS = T.StructType([
    T.StructField("coin_id", T.LongType(), True),
    T.StructField("opentime", T.LongType(), False),
    T.StructField("openprice", T.StringType(), False),
    T.StructField("highprice", T.StringType(), False),
    T.StructField("lowprice", T.StringType(), False),
    T.StructField("closeprice", T.StringType(), False),
    T.StructField("volume", T.StringType(), False),
])

KLINE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType(), True),
    T.StructField("run_id", T.LongType(), True),
    T.StructField("market", T.StringType(), True),
    T.StructField("endpoint", T.StringType(), True),
    T.StructField("symbol", T.StringType(), True),
    T.StructField("bar_interval", T.StringType(), True),
    T.StructField("page_no", T.IntegerType(), True),
    T.StructField("cursor_ms", T.LongType(), True),
    T.StructField("cursor_kind", T.StringType(), True),
    T.StructField("page_limit", T.IntegerType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
])

EXCHANGE_INFO = T.StructType([
    T.StructField("snapshot_id", T.LongType(), True),
    T.StructField("market", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
])

TABLES = {
    "instruments": INSTRUMENTS,
    "daily_bars": DAILY_BARS,
    "kline_responses": KLINE_RESPONSES,
    "exchange_info": EXCHANGE_INFO,
}

# Columns of a decoded candle page row.
KLINE_ROW = T.StructType([
    T.StructField("response_id", T.LongType(), True),
    T.StructField("symbol", T.StringType(), True),
    T.StructField("market", T.StringType(), True),
    T.StructField("bar_interval", T.StringType(), True),
    T.StructField("pos", T.IntegerType(), True),
    T.StructField("opentime", T.LongType(), True),
    T.StructField("open", T.StringType(), True),
    T.StructField("high", T.StringType(), True),
    T.StructField("low", T.StringType(), True),
    T.StructField("close", T.StringType(), True),
    T.StructField("volume", T.StringType(), True),
])

KLINE_REJECT = T.StructType([
    T.StructField("response_id", T.LongType(), True),
    T.StructField("pos", T.IntegerType(), True),
    T.StructField("reason", T.StringType(), True),
])
