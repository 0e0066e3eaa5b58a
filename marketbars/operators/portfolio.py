"""One portfolio over all symbols: position weights at a common volatility target, and the days' results.

A day's positions form one row with a list, bounded by the symbols traded that
day. Everything after that works on days, so long histories and wide universes
both spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketbars.functions.columns import safe_div, utc_date

TARGET = 0.2
FACTOR = 19.0
MEAN_FORECAST = 10.0


def _total(values: Column) -> Column:
    """Sum of the non-null numbers of an array; NULL if there are none."""
    present = F.filter(values, lambda v: v.isNotNull())
    return F.when(F.size(present) > 0, F.aggregate(present, F.lit(0.0), lambda a, v: a + v))


def daily_books(signals: DataFrame, target: float = TARGET, factor: float = FACTOR) -> DataFrame:
    """``(ts, held)`` with every position's symbol, close, signal, next-day return and weight.

    ``signals`` has ``symbol, ts, close, signal, sd, next_day_returns``. A position's
    base is its signal over its own volatility, shared by the day's number of
    positions. One factor, the target over the volatility of the days' base
    returns, then scales them all; it looks ahead over the whole period.
    """
    tilt = F.col("signal") * target / (MEAN_FORECAST * F.col("sd") * factor)
    days = signals.groupBy("ts").agg(F.collect_list(F.struct("symbol", "close", "signal", F.col("next_day_returns").alias("ret"), tilt.alias("tilt"))).alias("held"))
    returns = safe_div(_total(F.transform("held", lambda h: h["tilt"] * h["ret"])), F.size("held"))
    scale = safe_div(F.lit(target), factor * days.select(F.stddev_samp(returns)).scalar())
    return days.withColumn("scale", safe_div(scale, F.size("held"))).select("ts", F.transform("held", lambda h: F.struct(
        h["symbol"].alias("symbol"), h["close"].alias("close"), h["signal"].alias("signal"), h["ret"].alias("ret"), (h["tilt"] * F.col("scale")).alias("weight"))).alias("held"))


def positions(books: DataFrame) -> DataFrame:
    """One row per position: ``(symbol, ts, close, signal, ret, weight)``."""
    return books.select("ts", F.explode("held").alias("h")).select("h.symbol", "ts", "h.close", "h.signal", "h.ret", "h.weight")


def weight_changes(held: DataFrame, days: DataFrame) -> DataFrame:
    """``(ts, symbol, change)``: how far each weight moved since the day before; absent positions weigh nothing.

    Each position counts for its own day and against the next one, so entries and exits need no join of days.
    """
    days = days.select("ts").withColumn("next_ts", F.lead("ts").over(Window.orderBy("ts")))
    weight = F.coalesce("weight", F.lit(0.0))
    both = F.array(F.struct(F.col("ts").alias("ts"), weight.alias("change")), F.struct(F.col("next_ts").alias("ts"), (-weight).alias("change")))
    moves = held.join(days, "ts").select("symbol", F.explode(both).alias("m")).filter(F.col("m.ts").isNotNull())
    return moves.groupBy(F.col("m.ts").alias("ts"), "symbol").agg(F.sum("m.change").alias("change"))


def turnover(books: DataFrame) -> DataFrame:
    """``(ts, turnover)``: the size of all weight changes of a day."""
    return weight_changes(positions(books), books).groupBy("ts").agg(F.sum(F.abs("change")).alias("turnover"))


def daily_results(books: DataFrame) -> DataFrame:
    """Positions, exposure, turnover, return, additive equity and drawdown of every day."""
    days = books.select("ts", F.size("held").cast("long").alias("positions"), _total(F.transform("held", lambda h: F.abs(h["weight"]))).alias("gross_exposure"),
                        _total(F.transform("held", lambda h: h["weight"] * h["ret"])).alias("portfolio_return"))
    # One row per day: the running sums are bounded by the calendar.
    so_far = Window.orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    rows = days.join(turnover(books), "ts").withColumn("equity", F.coalesce(F.sum("portfolio_return").over(so_far), F.lit(0.0)))
    return rows.select("ts", "positions", "gross_exposure", "turnover", "portfolio_return", "equity",
                       (F.greatest(F.lit(0.0), F.max("equity").over(so_far)) - F.col("equity")).alias("drawdown"))


def walk_forward_books(signals: DataFrame, warm_up: int = 365, target: float = TARGET, factor: float = FACTOR) -> DataFrame:
    """``(ts, held)`` as in :func:`daily_books`, but each day's weights use only what was known that day.

    ``signals`` has ``symbol, ts, signal, sd, next_day_returns`` for every symbol and
    day, and ``tradable``. The common factor comes from the base returns of earlier
    days; until there are ``warm_up`` of them, weights are NULL. Days without
    positions keep a row with an empty list.
    """
    tilt = F.col("signal") * target / (MEAN_FORECAST * F.col("sd") * factor)
    position = F.when(F.col("tradable") & F.col("signal").isNotNull() & (F.col("sd") > 0), F.struct("symbol", F.col("next_day_returns").alias("ret"), tilt.alias("tilt")))
    days = signals.groupBy("ts").agg(F.collect_list(position).alias("held"))
    earlier = Window.orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    # Only the days' returns pass through the running window, not their positions.
    base = days.select("ts", safe_div(_total(F.transform("held", lambda h: h["tilt"] * h["ret"])), F.size("held")).alias("base"))
    known = F.when(F.count("base").over(earlier) >= warm_up, F.stddev_samp("base").over(earlier))
    scales = base.select("ts", safe_div(F.lit(target), factor * known).alias("scale"))
    return days.join(scales, "ts").withColumn("scale", safe_div(F.col("scale"), F.size("held"))).select("ts", F.transform("held", lambda h: F.struct(
        h["symbol"].alias("symbol"), h["ret"].alias("ret"), (h["tilt"] * F.col("scale")).alias("weight"))).alias("held"))


def results_after_costs(books: DataFrame, costs: DataFrame) -> DataFrame:
    """Daily results from the first position on, less what the trades cost.

    ``costs`` has ``symbol, month, cost``. A trade pays the symbol's latest cost of
    an earlier month, or nothing if there is none. The last day has no return yet.
    """
    month = F.trunc(utc_date(F.unix_millis("ts")), "month")
    held = books.select("ts", F.explode("held").alias("h")).select("ts", "h.symbol", "h.weight").filter("weight is not null")
    changes = weight_changes(held, books).withColumn("month", month)
    # Each cost holds from the month after its own until the next one is known.
    following = F.lead("month").over(Window.partitionBy("symbol").orderBy("month"))
    start = F.add_months("month", 1)
    until = F.greatest(start, F.coalesce(following, books.select(F.max(month)).scalar()))
    valid = costs.withColumn("until", until).select("symbol", "cost", F.explode(F.sequence(start, "until", F.expr("interval 1 month"))).alias("month"))
    moved = F.abs("change")
    trades = changes.join(valid, ["symbol", "month"], "left").groupBy("ts").agg(F.sum(moved).alias("turnover"), F.sum(moved * F.coalesce("cost", F.lit(0.0))).alias("costs"))
    by_time, nothing = Window.orderBy("ts"), F.lit(0.0)
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    days = books.select("ts", F.size(F.filter("held", lambda h: h["weight"].isNotNull())).cast("long").alias("positions"),
                        F.coalesce(_total(F.transform("held", lambda h: h["weight"] * h["ret"])), nothing).alias("gross"))
    days = days.join(trades, "ts", "left").withColumn("started", F.sum("positions").over(so_far) > 0)
    days = days.withColumn("gross_return", F.when(F.lead("ts").over(by_time).isNotNull(), F.col("gross"))).withColumn("costs", F.coalesce("costs", nothing))
    days = days.filter("started").withColumn("net_return", F.col("gross_return") - F.col("costs"))
    return days.select("ts", "positions", F.coalesce("turnover", nothing).alias("turnover"), "gross_return", "costs", "net_return",
                       F.coalesce(F.sum("net_return").over(so_far), nothing).alias("equity"))


STATE = ["days", "total", "squares", "turnover", "high", "low", "fall"]


def _state(days, total, squares, turnover, high, low, fall) -> Column:
    """Mergeable statistics of consecutive days: count, sum of returns, squared deviations, sum of turnover,
    highest and lowest running sum, and greatest fall of it. The running sum starts at 0."""
    return F.struct(*[v.cast("double").alias(n) for n, v in zip(STATE, (days, total, squares, turnover, high, low, fall))])


def _merged(a: Column, b: Column) -> Column:
    """Statistics of two periods of which ``b`` follows ``a``."""
    apart = a["total"] * b["days"] - b["total"] * a["days"]
    spread = F.coalesce(safe_div(apart * apart, a["days"] * b["days"] * (a["days"] + b["days"])), F.lit(0.0))
    return _state(a["days"] + b["days"], a["total"] + b["total"], a["squares"] + b["squares"] + spread, a["turnover"] + b["turnover"],
                  F.greatest(a["high"], a["total"] + b["high"]), F.least(a["low"], a["total"] + b["low"]),
                  F.greatest(a["fall"], b["fall"], a["high"] - a["total"] - b["low"]))


def _merge_all(states: str) -> Column:
    nothing = _state(*[F.lit(0.0)] * len(STATE))
    return F.aggregate(F.array_sort(states), nothing, lambda a, s: _merged(a, s["state"]))


def summary(results: DataFrame, factor: float = FACTOR) -> DataFrame:
    """Statistics of the days with a return, per UTC calendar year and, with year NULL, over all of them."""
    r, zero = F.col("portfolio_return"), F.lit(0.0)
    day = _state(F.lit(1), r, zero, F.col("turnover"), F.greatest(r, zero), F.least(r, zero), F.greatest(-r, zero))
    days = results.filter(r.isNotNull()).select(F.year("ts").alias("year"), F.struct("ts", day.alias("state")).alias("day"))
    years = days.groupBy("year").agg(F.collect_list("day").alias("days")).select("year", _merge_all("days").alias("state"))
    periods = years.select(F.explode(F.array("year", F.lit(None).cast("int"))).alias("period"), F.struct("year", "state").alias("y"))
    merged = periods.groupBy("period").agg(F.collect_list("y").alias("years")).select("period", _merge_all("years").alias("s"))
    sd = F.sqrt(safe_div(F.col("s.squares"), F.when(F.col("s.days") > 1, F.col("s.days") - 1)))
    return merged.select(
        F.col("period").alias("year"), F.col("s.days").cast("long").alias("days"), F.col("s.total").alias("total_return"), (sd * factor).alias("volatility"),
        (safe_div(F.col("s.total") / F.col("s.days"), sd) * factor).alias("sharpe"), F.col("s.fall").alias("max_drawdown"), (F.col("s.turnover") / F.col("s.days")).alias("mean_turnover"))


def risk_contributions(books: DataFrame, factor: float = FACTOR) -> DataFrame:
    """Each symbol's share of the portfolio's return and volatility, per UTC calendar year and overall.

    Days on which a symbol earned nothing count as 0, by the period's number of
    days, so they need no rows.
    """
    result = F.transform("held", lambda h: h["weight"] * h["ret"])
    days = books.withColumn("portfolio", _total(result)).filter("portfolio is not null")
    period = F.explode(F.array(F.year("ts"), F.lit(None).cast("int"))).alias("year")
    whole = days.select(period, "portfolio").groupBy("year").agg(F.count("*").alias("n"), F.avg("portfolio").alias("mean"), F.var_samp("portfolio").alias("variance"))
    rows = days.select("ts", "portfolio", F.explode("held").alias("h")).select("ts", "portfolio", "h.symbol", (F.col("h.weight") * F.col("h.ret")).alias("r"))
    sums = rows.filter("r is not null").select(period, "symbol", "r", "portfolio").groupBy("year", "symbol").agg(
        F.count("*").alias("days_held"), F.sum("r").alias("total_return"), F.sum(F.col("r") * F.col("r")).alias("squares"), F.sum(F.col("r") * F.col("portfolio")).alias("products"))
    both = sums.join(whole.withColumnRenamed("year", "y"), F.col("year").eqNullSafe(F.col("y")))
    free = F.when(F.col("n") > 1, F.col("n") - 1)
    variance = safe_div(F.col("squares") - F.col("total_return") * F.col("total_return") / F.col("n"), free)
    return both.select("year", "symbol", "days_held", "total_return", (F.sqrt(F.greatest(variance, F.lit(0.0))) * factor).alias("volatility"),
                       safe_div(safe_div(F.col("products") - F.col("total_return") * F.col("mean"), free), F.col("variance")).alias("risk_share"))
