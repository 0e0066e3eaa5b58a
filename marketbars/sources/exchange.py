"""Fetching candle pages and instrument lists from the exchange's REST API.

Requests are a DataFrame, spread over tasks by symbol; each task walks its
symbols' pages in order (a backward walk's next cursor is the first open time
of the page before) and emits one raw response row per HTTP request, in the
``kline_responses`` layout. Responses are landed (appended to the table)
before anything decodes them, so a task retry or a second action never calls
the exchange again for the same run.

The transport is pluggable: a callable ``(url, params) -> (status, body)``
that returns ``(None, None)`` when no answer arrived. The default transport is
offline (every request lands unanswered, and no socket is opened); pass
:class:`HttpTransport` with the exchange's base URLs for live fetching.
"""

from __future__ import annotations

import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F

from marketbars.functions.candles import candle_element, parse_body

FUTURES_PAGE = 500
SPOT_PAGE = 1000
DAY_MS = 86_400_000

RESPONSE_COLUMNS = ["run_id", "market", "endpoint", "symbol", "bar_interval", "page_no", "cursor_ms",
                    "cursor_kind", "page_limit", "fetched_at", "http_status", "body"]
RESPONSE_SCHEMA = ("run_id long, market string, endpoint string, symbol string, bar_interval string, "
                   "page_no int, cursor_ms long, cursor_kind string, page_limit int, "
                   "fetched_at timestamp, http_status int, body string")


def offline_transport(url: str, params: dict) -> tuple[int | None, str | None]:
    """No network: every request is recorded as unanswered."""
    return None, None


@dataclass
class HttpTransport:
    """Plain HTTPS GET with a timeout; a timeout or connection failure is an
    unanswered request."""

    timeout_s: float = 10.0
    pause_s: float = 0.0

    def __call__(self, url: str, params: dict) -> tuple[int | None, str | None]:
        query = urllib.parse.urlencode({k: v for k, v in params.items() if v is not None})
        if self.pause_s:
            time.sleep(self.pause_s)
        try:
            with urllib.request.urlopen(f"{url}?{query}", timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None


@dataclass
class Endpoints:
    """Candle and instrument-list URLs of the futures and spot markets."""

    futures_klines: str = ""
    spot_klines: str = ""
    futures_info: str = ""
    spot_info: str = ""

    def klines(self, market: str) -> str:
        return self.futures_klines if market == "futures" else self.spot_klines


def _first_open_time(body: str | None) -> int | None:
    """Open time of the page's first well-formed candle."""
    try:
        page = json.loads(body) if body else None
    except ValueError:
        return None
    for candle in page if isinstance(page, list) else []:
        if isinstance(candle, list) and len(candle) >= 6 and type(candle[0]) is int \
                and all(isinstance(x, str) for x in candle[1:6]):
            return candle[0]
    return None


def _last_open_time(body: str | None) -> int | None:
    """Open time of the page's last element, if that is a candle."""
    try:
        last = json.loads(body)[-1][0]
    except (ValueError, IndexError, TypeError, KeyError):
        return None
    return last if type(last) is int else None


def _page_size(body: str | None) -> int | None:
    try:
        page = json.loads(body) if body else None
    except ValueError:
        return None
    return len(page) if isinstance(page, list) else None


def _now():
    return pd.Timestamp.now(tz="UTC").tz_localize(None)


def backward_steps(row: dict, ask):
    """Requests of a backward walk as ``(page_no, cursor, answer)``.

    ``ask(cursor)`` gives an answer, its first accepted open time and its number
    of elements. The walk ends where a page has no accepted candle, doesn't start
    before its own cursor, or is short on the spot market. Pages that ``row``
    lists as ``landed`` are used without a request.
    """
    landed = {p["cursor_ms"]: (p["first_opentime"], p["elements"]) for p in (() if row.get("landed") is None else row["landed"])}
    cursor, page_no = int(row["cursor_ms"]), int(row.get("pages_before") or 0)
    while True:
        if cursor in landed:
            first, size = landed[cursor]
        else:
            page_no += 1
            answer, first, size = ask(cursor)
            yield page_no, cursor, answer
        if first is None or first >= cursor or (row["market"] == "spot" and size < row["page_limit"]):
            return
        cursor = int(first)


def forward_steps(row: dict, ask):
    """Requests of a forward walk, until a page is not full (caught up) or its
    last open time is no step forward. ``ask`` gives that time as second item."""
    cursor = int(row["cursor_ms"])
    for page_no in count(1):
        answer, last, size = ask(cursor)
        yield page_no, cursor, answer
        if last is None or size < row["page_limit"] or last <= cursor:
            return
        cursor = int(last)


def _response(row: dict, run_id: int, page_no: int, cursor: int, answer: tuple) -> dict:
    return dict(run_id=run_id, market=row["market"], endpoint="klines", symbol=row["symbol"], bar_interval=row["bar_interval"],
                page_no=page_no, cursor_ms=cursor, cursor_kind=row.get("cursor_kind", "endTime"), page_limit=int(row["page_limit"]),
                fetched_at=_now(), http_status=answer[0], body=answer[1])


def _walk(row: dict, transport, endpoints: Endpoints, run_id: int, steps, bound: str, end_of) -> list[dict]:
    def ask(cursor: int):
        params = {"symbol": row["symbol"], "interval": row["bar_interval"], "limit": int(row["page_limit"]), bound: cursor}
        status, body = transport(endpoints.klines(row["market"]), params)
        return (status, body), end_of(body) if status == 200 else None, _page_size(body) or 0

    return [_response(row, run_id, *step) for step in steps(row, ask)]


def walk_backward(row: dict, transport, endpoints: Endpoints, run_id: int) -> list[dict]:
    """Pages ending at a cursor, each starting where the next one ends."""
    return _walk(row, transport, endpoints, run_id, backward_steps, "endTime", _first_open_time)


def walk_forward(row: dict, transport, endpoints: Endpoints, run_id: int) -> list[dict]:
    """Pages starting at a coin's mark, each where the one before it ends."""
    return _walk(row, transport, endpoints, run_id, forward_steps, "startTime", _last_open_time)


def fetch_pages(requests, transport=None, endpoints: Endpoints | None = None, run_id: int = 0,
                partitions: int | None = None):
    """Run every request walk and return raw response rows (no response id).

    ``requests`` has ``market, symbol, bar_interval, cursor_kind, cursor_ms,
    page_limit``: ``endTime`` rows walk backward from the cursor,
    ``startTime`` rows forward. Walks are spread evenly over ``partitions``
    tasks, by default the shuffle partitions of the session.
    """
    transport = transport or offline_transport
    endpoints = endpoints or Endpoints()

    def run(batches):
        for pdf in batches:
            for row in pdf.to_dict("records"):
                walk = walk_backward if row["cursor_kind"] == "endTime" else walk_forward
                yield pd.DataFrame(walk(row, transport, endpoints, run_id), columns=RESPONSE_COLUMNS)

    # An explicit count: adaptive execution would merge these few small rows into one task.
    spread = requests.repartition(partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInPandas(run, schema=RESPONSE_SCHEMA)


SERIES = ["market", "symbol", "bar_interval"]
PAGE = [*SERIES, "cursor_kind", "cursor_ms", "page_no", "page_limit"]


def page_members(asked: pd.DataFrame, series: pd.DataFrame) -> pd.DataFrame:
    """The pages that answer the walks asked of one series, as lists of candle ids.

    ``series`` holds the ids and times of its candles, not their texts.
    ``accepted`` is a candle's own open time if it is well formed.
    """
    series = series.sort_values(["opentime", "candle_id"])
    times, ids = series["opentime"].to_numpy(), series["candle_id"].to_numpy()
    accepted = series["accepted"].to_numpy("float64", na_value=np.nan)
    good, pages = np.flatnonzero(~np.isnan(accepted)), []

    def upto(cursor: int):
        end = int(times.searchsorted(cursor, "right"))
        start = max(end - limit, 0)
        first = good[good.searchsorted(start):][:1]
        return ids[start:end], int(accepted[first[0]]) if len(first) and first[0] < end else None, end - start

    def since(cursor: int):
        start = int(times.searchsorted(cursor))
        page = ids[start:start + limit]
        last = accepted[start + len(page) - 1] if len(page) else np.nan
        return page, None if np.isnan(last) else int(last), len(page)

    for row in asked.to_dict("records"):
        limit = int(row["page_limit"])
        steps = backward_steps(row, upto) if row["cursor_kind"] == "endTime" else forward_steps(row, since)
        pages += [{**row, "page_no": page_no, "cursor_ms": cursor, "candle_ids": members.tolist()} for page_no, cursor, members in steps]
    return pd.DataFrame(pages, columns=[*PAGE, "candle_ids"])


def pages_from_candles(requests, candles, run_id: int = 0):
    """Run every request walk as :func:`fetch_pages` does, answered from a table
    of candles ``(candle_id, market, symbol, bar_interval, opentime, candle)``.

    Walks are followed over the open times alone, one number per candle of a
    series. The texts then join their pages by candle id, so no task sees more
    of a long series than some of its pages.
    """
    accepted = candle_element(parse_body("candle"), F.lit(0))["opentime"]
    held = candles.join(requests.select(*SERIES).distinct(), SERIES, "left_semi")
    times = held.select(*SERIES, "opentime", "candle_id", accepted.alias("accepted"))
    types = dict(requests.dtypes) | {"page_no": "int", "page_limit": "int"}
    pages = requests.groupBy(*SERIES).cogroup(times.groupBy(*SERIES)).applyInPandas(
        page_members, ", ".join(f"{c} {types[c]}" for c in PAGE) + ", candle_ids array<long>")
    members = pages.select(*PAGE, F.posexplode_outer("candle_ids").alias("position", "candle_id"))
    texts = members.join(held.select(*SERIES, "candle_id", "candle"), [*SERIES, "candle_id"], "left").groupBy(*PAGE).agg(
        F.array_sort(F.collect_list(F.when(F.col("candle").isNotNull(), F.struct("position", "candle")))).alias("page"))
    body = F.concat(F.lit("["), F.array_join(F.transform("page", lambda c: c["candle"]), ","), F.lit("]"))
    return texts.select(F.lit(run_id).cast("long").alias("run_id"), "market", F.lit("klines").alias("endpoint"), "symbol", "bar_interval", "page_no",
                        "cursor_ms", "cursor_kind", "page_limit", F.current_timestamp().alias("fetched_at"), F.lit(200).alias("http_status"), body.alias("body"))


def lists_from_symbols(symbols):
    """One instrument list per market, from a table of entries ``(entry_id, market, entry)``."""
    entries = F.transform(F.array_sort(F.collect_list(F.struct("entry_id", "entry"))), lambda e: e["entry"])
    return symbols.groupBy("market").agg(F.concat(F.lit('{"symbols":['), F.array_join(entries, ","), F.lit("]}")).alias("body")).select(
        "market", F.current_timestamp().alias("fetched_at"), F.lit(200).alias("http_status"), "body")


def fetch_instrument_lists(spark, markets=("futures", "spot"), transport=None,
                           endpoints: Endpoints | None = None):
    """One instrument-list request per market, in the ``exchange_info`` layout
    (no snapshot id)."""
    transport = transport or offline_transport
    endpoints = endpoints or Endpoints()
    wanted = spark.createDataFrame([(m,) for m in markets], "market string")

    def run(batches):
        for pdf in batches:
            rows = []
            for market in pdf["market"]:
                url = endpoints.futures_info if market == "futures" else endpoints.spot_info
                status, body = transport(url, {})
                rows.append(dict(market=market, fetched_at=_now(), http_status=status, body=body))
            yield pd.DataFrame(rows, columns=["market", "fetched_at", "http_status", "body"])

    return wanted.mapInPandas(run, schema="market string, fetched_at timestamp, http_status int, body string")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
