"""The recursive EMA on one symbol's series, run inside a Spark task.

Kept free of other package imports and shipped by value, so executors need
only pandas and NumPy.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle


def seeded_ema(closes: np.ndarray, span: int) -> np.ndarray:
    """EMA of span ``n`` with alpha = 2 / (n + 1) over positions of one series.

    Rows before the n-th are NaN. The n-th is the mean of the non-missing
    closes among the first n; if there are none, the EMA starts at the first
    close after them. From there, ``e = (1 − α)·e + α·c``; a missing close
    repeats ``e``; a close after ``g`` missing rows gives
    ``(d·e + α·c) / (d + α)`` with ``d = (1 − α)^(g + 1)``. That recursion is
    pandas' ``ewm(span=n, adjust=False)`` with missing values kept in place.
    A series shorter than n is all NaN.
    """
    n = int(span)
    out = np.full(len(closes), np.nan)
    if len(closes) < n:
        return out
    seeded = np.array(closes, dtype="float64", copy=True)
    head = seeded[:n]
    present = head[~np.isnan(head)]
    seeded[: n - 1] = np.nan
    seeded[n - 1] = present.mean() if present.size else np.nan
    ema = pd.Series(seeded).ewm(span=n, adjust=False).mean().to_numpy()
    out[n - 1:] = ema[n - 1:]
    return out


def ema_group(pdf: pd.DataFrame, spans: dict[str, int], value: str) -> pd.DataFrame:
    """Add one EMA column per ``spans`` entry to one symbol's rows."""
    pdf = pdf.sort_values("ts", kind="stable").reset_index(drop=True)
    closes = pdf[value].to_numpy(dtype="float64", na_value=np.nan)
    for name, span in spans.items():
        pdf[name] = seeded_ema(closes, span)
    return pdf


STATE = ["last_opentime", "rows", "seed_sum", "seed_count", "ema", "weight", "abs_sum", "abs_count"]
STATE_SCHEMA = ("symbol string, last_opentime long, rows long, seed_sum array<double>, seed_count array<long>, "
                "ema array<double>, weight array<double>, abs_sum double, abs_count long")
STEP_SCHEMA = "array<struct<opentime:long,close:double,ema_fast:double,ema_slow:double,forecast:double,adjusted_forecast:double>>"


def carry_forward(state: pd.DataFrame, bars: pd.DataFrame, spans: tuple[int, int], scale: float) -> pd.DataFrame:
    """One symbol's forecast state after its new ``bars``, and what the causal
    EMA table shows at each of them (``steps``).

    The state is what :func:`seeded_ema` and the expanding scaling depend on: rows
    seen, the sums that seed each EMA, each EMA with the weight that missing
    closes have left it, and the forecast's magnitudes so far.
    """
    symbol = (state if len(state) else bars)["symbol"].iloc[0]
    if len(state):
        last, rows, seed_sum, seed_count, ema, weight, abs_sum, abs_count = state[STATE].iloc[0]
        seed_sum, seed_count, ema, weight = (list(v) for v in (seed_sum, seed_count, ema, weight))
        ema = [np.nan if e is None else e for e in ema]
    else:
        last, rows, seed_sum, seed_count, ema, weight, abs_sum, abs_count = None, 0, [0.0, 0.0], [0, 0], [np.nan] * 2, [1.0, 1.0], 0.0, 0
    steps = []
    bars = bars.sort_values("opentime")
    for last, close in zip(bars["opentime"].tolist(), bars["close"].astype("float64").tolist()):
        rows, present = rows + 1, not np.isnan(close)
        for k, n in enumerate(spans):
            alpha = 2 / (n + 1)
            if rows <= n and present:
                seed_sum[k] += close
                seed_count[k] += 1
            if rows == n and seed_count[k]:
                ema[k] = seed_sum[k] / seed_count[k]
            elif rows > n:
                weight[k] *= 1 - alpha
                if present:
                    ema[k] = close if np.isnan(ema[k]) else (weight[k] * ema[k] + alpha * close) / (weight[k] + alpha)
                    weight[k] = 1.0
        forecast, adjusted = ema[0] - ema[1], np.nan
        if not np.isnan(forecast):
            abs_sum, abs_count = abs_sum + abs(forecast), abs_count + 1
            adjusted = scale * forecast * abs_count / abs_sum if abs_sum else np.nan
        values = (last, *(None if np.isnan(v) else float(v) for v in (close, *ema, forecast, adjusted)))
        steps.append(dict(zip(("opentime", "close", "ema_fast", "ema_slow", "forecast", "adjusted_forecast"), values)))
    ema = [None if np.isnan(e) else e for e in ema]
    return pd.DataFrame([(symbol, last, rows, seed_sum, seed_count, ema, weight, abs_sum, abs_count, steps)], columns=["symbol", *STATE, "steps"])


cloudpickle.register_pickle_by_value(sys.modules[__name__])
