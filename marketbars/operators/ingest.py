"""Landed exchange responses to bars: decoding candle pages, rejects, page
bounds, stitching backward walks, and the instrument lists.

A page is parsed once into an array of element structs; page-level facts (the
last accepted position, the first open time, element counts) are computed
inside the row with array functions, so none of them needs a shuffle.
Malformed input never raises: it lands in the rejects with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketbars.functions.candles import (as_array, candle_element, extra_items, is_json_object,
                                          parse_body, string_field)

PAGE_META = ["response_id", "run_id", "market", "endpoint", "symbol", "bar_interval", "page_no",
             "cursor_ms", "cursor_kind", "page_limit", "fetched_at", "http_status"]
KLINE_COLUMNS = ["response_id", "symbol", "market", "bar_interval", "pos", "opentime", "open",
                 "high", "low", "close", "volume"]
REQUEST_KEY = ["market", "symbol", "bar_interval", "cursor_kind", "cursor_ms"]


def parse_pages(responses: DataFrame) -> DataFrame:
    """One row per response with its classification and parsed elements.

    Adds ``reason`` (NULL for a good page: status 200 and a JSON array body;
    else ``no_answer``, ``http_status``, ``not_json`` or ``not_array``),
    ``elements`` (array size), ``candles`` (element structs), ``last_pos`` and
    ``first_pos`` (of accepted elements) and ``bars`` (accepted count).
    """
    meta = [c for c in PAGE_META if c in responses.columns]
    v = parse_body("body")
    df = responses.select(*meta, v.alias("_v"))
    arr = as_array(F.col("_v"))
    reason = F.when(F.col("http_status").isNull(), "no_answer") \
        .when(F.col("http_status") != 200, "http_status") \
        .when(F.col("_v").isNull(), "not_json") \
        .when(arr.isNull(), "not_array")
    df = df.select(*meta, reason.alias("reason"),
                   F.when(reason.isNull(), F.transform(arr, candle_element)).alias("candles"))
    # Elements keep their array index as pos, so page-level facts come from a
    # boolean array and index lookups, without copying element structs.
    flags = F.transform("candles", lambda c: c["accepted"])
    df = df.withColumn("_flags", flags)
    first = F.array_position("_flags", True)
    last = F.size("_flags") - F.array_position(F.reverse("_flags"), True)
    good = F.col("reason").isNull()
    return df.select(
        *meta, "reason", "candles",
        F.when(good, F.size("candles")).alias("elements"),
        F.when(good, F.size(F.filter("_flags", lambda x: x))).alias("bars"),
        F.when(first > 0, (first - 1).cast("int")).alias("first_pos"),
        F.when(first > 0, last.cast("int")).alias("last_pos"))


def element_at_pos(pos_column: str, field: str):
    """A field of the page element at a 0-based position column."""
    return F.get(F.col("candles"), F.col(pos_column))[field]


def accepted_candles(pages: DataFrame, drop_last: bool = False, keep_items: bool = False) -> DataFrame:
    """One row per accepted element of every good page, with the page's
    metadata. ``drop_last`` removes each page's accepted element with the
    greatest position (the still-open bar, or the overlap with the next page),
    by position even if that bar has closed."""
    good = pages.filter(F.col("reason").isNull())
    keep = (lambda s: s["accepted"] & (s["pos"] < F.col("last_pos"))) if drop_last \
        else (lambda s: s["accepted"])
    meta = [c for c in PAGE_META if c in pages.columns]
    rows = good.select(*meta, F.explode(F.filter("candles", keep)).alias("c"))
    fields = [F.col(f"c.{f}").alias(f) for f in ["pos", "opentime", "open", "high", "low", "close", "volume"]]
    if keep_items:
        fields.append(F.col("c.element").alias("element"))
    return rows.select(*meta, *fields)


def parse_kline_pages(responses: DataFrame) -> DataFrame:
    """Typed bar rows of every accepted element of every good page. Pages
    fetched twice give rows twice; values are the JSON strings as written."""
    return accepted_candles(parse_pages(responses)).select(*KLINE_COLUMNS)


def rejects_of(pages: DataFrame) -> DataFrame:
    """Rejects of parsed pages: whole responses (pos NULL) by status and body,
    and ``bad_element`` for each element of a good page that is not an
    accepted candle."""
    whole = F.array(F.struct(F.lit(None).cast("int").alias("pos"), F.col("reason").alias("reason")))
    elements = F.transform(F.filter("candles", lambda c: ~c["accepted"]), lambda c: F.struct(c["pos"].alias("pos"), F.lit("bad_element").alias("reason")))
    return pages.select("response_id", F.explode(F.when(F.col("reason").isNotNull(), whole).otherwise(elements)).alias("r")).select("response_id", "r.*")


def kline_rejects(responses: DataFrame) -> DataFrame:
    """Every landed response or element that cannot become a bar, with the
    reason."""
    return rejects_of(parse_pages(responses))


def drop_open_bar(klines: DataFrame) -> DataFrame:
    """Remove each response's accepted row with the greatest ``pos``.

    For rows already exploded from pages; when starting from pages, use
    ``accepted_candles(pages, drop_last=True)``, which needs no shuffle.
    """
    last = F.max("pos").over(Window.partitionBy("response_id"))
    return klines.withColumn("_last", last).filter(F.col("pos") < F.col("_last")).drop("_last")


def concat_pages(*pages: DataFrame) -> DataFrame:
    """Pages of candles one after another, duplicates kept."""
    out = pages[0]
    for more in pages[1:]:
        out = out.unionByName(more)
    return out


def page_bounds(responses: DataFrame) -> DataFrame:
    """First and last accepted open time (by position) of each good page with
    at least one accepted element; the first is the next backward cursor."""
    pages = parse_pages(responses).filter(F.col("reason").isNull() & (F.col("bars") > 0))
    return pages.select("response_id", "symbol", "bar_interval", "page_no",
                        element_at_pos("first_pos", "opentime").alias("first_opentime"),
                        element_at_pos("last_pos", "opentime").alias("last_opentime"),
                        F.col("bars").cast("int"), F.col("elements").cast("int"))


def _chosen_pages(pages: DataFrame) -> DataFrame:
    """One good page per request: the latest fetch, then the greatest id. Ids are
    chosen without the pages' candles, which then stay where they are."""
    latest = pages.filter(F.col("reason").isNull()).groupBy(*REQUEST_KEY).agg(F.max(F.struct("fetched_at", "response_id")).alias("page"))
    return pages.join(latest.select(F.col("page.response_id").alias("response_id")), "response_id", "left_semi")


def stitch_history(pages: DataFrame, key: list[str], keep_extra: bool = False) -> DataFrame:
    """Stitch backward walks into one row per ``key`` + opentime.

    Each request contributes its chosen page minus that page's last accepted
    bar; overlapping pages give a bar once, and where chosen pages disagree
    the latest fetch (then the greatest response id) wins. The resolution is a
    ``max`` over a struct, so it combines map-side.
    """
    chosen = _chosen_pages(pages)
    rows = accepted_candles(chosen, drop_last=True, keep_items=keep_extra)
    values = ["open", "high", "low", "close", "volume"]
    cols = [F.col("fetched_at"), F.col("response_id")] + [F.col(v) for v in values]
    if keep_extra:
        cols.append(extra_items(F.col("element")).alias("extra"))
    best = rows.groupBy(*key, "opentime").agg(F.max(F.struct(*cols)).alias("b"))
    out = [*key, "opentime", *[F.col(f"b.{v}").alias(v) for v in values]]
    if keep_extra:
        out.append(F.col("b.extra").alias("extra"))
    return best.select(*out)


def futures_walks(responses: DataFrame) -> DataFrame:
    """Responses of the backward walks over daily futures candles."""
    return responses.filter((F.col("market") == "futures") & (F.col("bar_interval") == "1d") & (F.col("cursor_kind") == "endTime"))


def perp_history(responses: DataFrame) -> DataFrame:
    """Daily futures history per symbol from its backward walk of pages."""
    return stitch_history(parse_pages(futures_walks(responses)), ["symbol"])


def spot_history(responses: DataFrame) -> DataFrame:
    """Spot history per pair and interval, keeping items past the sixth as
    ``extra``."""
    pages = parse_pages(responses.filter((F.col("market") == "spot") & (F.col("cursor_kind") == "endTime")))
    return stitch_history(pages, ["symbol", "bar_interval"], keep_extra=True)


def walk_states(responses: DataFrame) -> DataFrame:
    """Each backward walk (market, symbol, interval, across runs): good pages
    landed, whether it finished, the cursor to resume from, its greatest cursor,
    and its good pages as ``landed`` (cursor, first open time, elements).

    A futures walk is finished when a good page starts at its cursor; a spot
    walk when a good page is shorter than its limit. An unfinished walk
    resumes at the smallest first open time of its good pages.
    """
    pages = parse_pages(responses.filter(F.col("cursor_kind") == "endTime"))
    good = F.col("reason").isNull()
    pages = pages.withColumn("first_opentime", F.when(good, element_at_pos("first_pos", "opentime")))
    done = (good & (F.col("market") == "futures") & (F.col("first_opentime") == F.col("cursor_ms"))) | \
           (good & (F.col("market") == "spot") & (F.col("elements") < F.col("page_limit")))
    walk = ["market", "symbol", "bar_interval"]
    # A request answered more than once counts as in the stitched history: by its latest good answer.
    requests = pages.groupBy(*walk, "cursor_ms").agg(
        F.max(F.when(good, F.struct("fetched_at", "response_id", "first_opentime", "elements"))).alias("page"),
        F.bool_or(F.coalesce(done, F.lit(False))).alias("done"), F.min(F.when(good, F.col("first_opentime"))).alias("first"))
    landed = F.when(F.col("page").isNotNull(), F.struct("cursor_ms", "page.first_opentime", "page.elements"))
    states = requests.groupBy(*walk).agg(
        F.count("page").alias("good_pages"), F.bool_or("done").alias("complete"), F.min("first").alias("first"),
        F.max("cursor_ms").alias("last_cursor_ms"), F.collect_list(landed).alias("landed"))
    return states.select(*walk, "good_pages", "complete", F.when(~F.col("complete"), F.col("first")).alias("resume_cursor_ms"), "last_cursor_ms", "landed")


def resume_points(responses: DataFrame) -> DataFrame:
    """For each backward walk: good pages landed, whether it finished, and the
    cursor to resume from."""
    return walk_states(responses).select("market", "symbol", "bar_interval", "good_pages", "complete", "resume_cursor_ms")


def latest_listing(exchange_info: DataFrame, market: str) -> DataFrame:
    """The entries of the latest good instrument list of ``market``: status
    200, a JSON object body whose ``symbols`` is an array; latest fetch, then
    greatest snapshot id."""
    v = parse_body("body")
    rows = exchange_info.filter((F.col("market") == market) & (F.col("http_status") == 200)) \
        .select("snapshot_id", "fetched_at", v.alias("_v"))
    symbols = F.try_variant_get(F.col("_v"), "$.symbols", "array<variant>")
    good = rows.filter(is_json_object(F.col("_v")) & symbols.isNotNull()) \
        .withColumn("_order", F.struct("fetched_at", "snapshot_id"))
    latest = good.select(F.max("_order")).scalar()
    return good.filter(F.col("_order") == latest) \
        .select(F.explode(F.try_variant_get(F.col("_v"), "$.symbols", "array<variant>")).alias("e"))


def active_perpetuals(exchange_info: DataFrame) -> DataFrame:
    """Trading perpetual futures symbols from the latest good futures list."""
    e = F.col("e")
    entries = latest_listing(exchange_info, "futures").filter(is_json_object(e)).select(
        string_field(e, "symbol").alias("symbol"), string_field(e, "status").alias("status"),
        string_field(e, "contractType").alias("contract_type"))
    keep = (F.col("symbol") != "") & (F.col("contract_type") == "PERPETUAL") & (F.col("status") == "TRADING")
    return entries.filter(keep).select("symbol").distinct()


def active_spot_pairs(exchange_info: DataFrame) -> DataFrame:
    """Trading spot pairs with base and quote asset from the latest good spot list."""
    e = F.col("e")
    entries = latest_listing(exchange_info, "spot").filter(is_json_object(e)).select(
        string_field(e, "symbol").alias("symbol"), string_field(e, "status").alias("status"),
        string_field(e, "baseAsset").alias("base_asset"), string_field(e, "quoteAsset").alias("quote_asset"))
    keep = (F.col("status") == "TRADING") & F.col("symbol").isNotNull() & \
        F.col("base_asset").isNotNull() & F.col("quote_asset").isNotNull()
    return entries.filter(keep).select("symbol", "base_asset", "quote_asset").distinct()
