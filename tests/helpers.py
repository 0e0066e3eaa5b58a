"""Builders of small panels and comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import types as T

DAY0 = dt.datetime(2024, 1, 1)


def panel(spark, closes, symbol="AAAUSDT", extra=None):
    """One symbol's daily series; ``None`` is a missing close."""
    rows = [(symbol, DAY0 + dt.timedelta(days=i), None if c is None else float(c))
            for i, c in enumerate(closes)]
    schema = T.StructType([T.StructField("symbol", T.StringType()),
                           T.StructField("ts", T.TimestampType()),
                           T.StructField("close", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def column(df, name, order="ts"):
    return [r[name] for r in df.orderBy(order).select(name).collect()]


def close_to(actual, expected, tol=1e-6):
    assert len(actual) == len(expected), (actual, expected)
    for a, e in zip(actual, expected):
        if e is None:
            assert a is None or (isinstance(a, float) and math.isnan(a)), (actual, expected)
        else:
            assert a is not None and abs(a - e) <= tol * max(1.0, abs(e)), (actual, expected)
