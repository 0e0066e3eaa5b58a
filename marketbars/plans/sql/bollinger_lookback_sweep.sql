WITH stored AS (
  SELECT i.symbol, b.coin_id, b.opentime, b.openprice, b.highprice, b.lowprice, b.closeprice, b.volume
  FROM daily_bars b JOIN instruments i ON b.coin_id = i.id
),
long_enough AS (
  SELECT coin_id FROM daily_bars WHERE coin_id IS NOT NULL GROUP BY coin_id HAVING count(*) >= 365
),
ranked AS (
  SELECT symbol, opentime,
         TRY_CAST(closeprice AS DECIMAL(38,8)) AS c,
         TRY_CAST(highprice AS DECIMAL(38,8)) AS h,
         TRY_CAST(lowprice AS DECIMAL(38,8)) AS l,
         row_number() OVER (PARTITION BY symbol, opentime
                            ORDER BY TRY_CAST(volume AS DECIMAL(28,8)) DESC NULLS LAST,
                                     TRY_CAST(closeprice AS DECIMAL(38,8)) DESC NULLS LAST,
                                     TRY_CAST(highprice AS DECIMAL(38,8)) DESC NULLS LAST,
                                     TRY_CAST(lowprice AS DECIMAL(38,8)) DESC NULLS LAST) AS rn
  FROM stored
  WHERE ends_with(symbol, 'USDT') AND coin_id IN (SELECT coin_id FROM long_enough)
),
panel AS (
  SELECT symbol, make_timestamp((opentime // 1000) * 1000000) AS ts, CAST(c AS DOUBLE) AS close,
         CAST(h AS DOUBLE) AS high, CAST(l AS DOUBLE) AS low
  FROM ranked WHERE rn = 1
),
syms AS (SELECT DISTINCT symbol FROM panel),
aligned AS (
  SELECT g.symbol, g.ts, p.close, p.high, p.low
  FROM (SELECT symbol, unnest((SELECT list(DISTINCT ts ORDER BY ts) FROM panel)) AS ts FROM syms) g
  LEFT JOIN panel p ON p.symbol = g.symbol AND p.ts = g.ts
),
seq AS (
  SELECT symbol, ts, close, high, low,
         row_number() OVER (PARTITION BY symbol ORDER BY ts) AS pos,
         count(*) OVER (PARTITION BY symbol) AS n_rows
  FROM aligned
),
rets AS (
  SELECT *, ffill / lag(ffill) OVER w - 1 AS returns
  FROM (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ffill FROM seq) x
  WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
daily AS (
  SELECT *, lead(returns) OVER (PARTITION BY symbol ORDER BY ts) AS next_day_returns FROM rets
),
sw AS (SELECT *, CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20 THEN avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS b20m, CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20 THEN stddev_pop(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS b20s, CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS b30m, CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN stddev_pop(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS b30s, CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 39 PRECEDING AND CURRENT ROW) = 40 THEN avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 39 PRECEDING AND CURRENT ROW) END AS b40m, CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 39 PRECEDING AND CURRENT ROW) = 40 THEN stddev_pop(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 39 PRECEDING AND CURRENT ROW) END AS b40s, CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) = 50 THEN avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS b50m, CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) = 50 THEN stddev_pop(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS b50s, CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) = 60 THEN avg(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS b60m, CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) = 60 THEN stddev_pop(close) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS b60s FROM daily),
sweep AS (
  SELECT symbol, ts, CAST(20 AS INTEGER) AS lookback, CASE WHEN (10.0 * (2.0 * ((close - (b20m - 2.0 * b20s)) / nullif((b20m + 2.0 * b20s) - (b20m - 2.0 * b20s), 0)) - 1)) IS NULL THEN NULL ELSE least(greatest((10.0 * (2.0 * ((close - (b20m - 2.0 * b20s)) / nullif((b20m + 2.0 * b20s) - (b20m - 2.0 * b20s), 0)) - 1)), -20.0), 20.0) END AS forecast, next_day_returns FROM sw
  UNION ALL
  SELECT symbol, ts, CAST(30 AS INTEGER) AS lookback, CASE WHEN (10.0 * (2.0 * ((close - (b30m - 2.0 * b30s)) / nullif((b30m + 2.0 * b30s) - (b30m - 2.0 * b30s), 0)) - 1)) IS NULL THEN NULL ELSE least(greatest((10.0 * (2.0 * ((close - (b30m - 2.0 * b30s)) / nullif((b30m + 2.0 * b30s) - (b30m - 2.0 * b30s), 0)) - 1)), -20.0), 20.0) END AS forecast, next_day_returns FROM sw
  UNION ALL
  SELECT symbol, ts, CAST(40 AS INTEGER) AS lookback, CASE WHEN (10.0 * (2.0 * ((close - (b40m - 2.0 * b40s)) / nullif((b40m + 2.0 * b40s) - (b40m - 2.0 * b40s), 0)) - 1)) IS NULL THEN NULL ELSE least(greatest((10.0 * (2.0 * ((close - (b40m - 2.0 * b40s)) / nullif((b40m + 2.0 * b40s) - (b40m - 2.0 * b40s), 0)) - 1)), -20.0), 20.0) END AS forecast, next_day_returns FROM sw
  UNION ALL
  SELECT symbol, ts, CAST(50 AS INTEGER) AS lookback, CASE WHEN (10.0 * (2.0 * ((close - (b50m - 2.0 * b50s)) / nullif((b50m + 2.0 * b50s) - (b50m - 2.0 * b50s), 0)) - 1)) IS NULL THEN NULL ELSE least(greatest((10.0 * (2.0 * ((close - (b50m - 2.0 * b50s)) / nullif((b50m + 2.0 * b50s) - (b50m - 2.0 * b50s), 0)) - 1)), -20.0), 20.0) END AS forecast, next_day_returns FROM sw
  UNION ALL
  SELECT symbol, ts, CAST(60 AS INTEGER) AS lookback, CASE WHEN (10.0 * (2.0 * ((close - (b60m - 2.0 * b60s)) / nullif((b60m + 2.0 * b60s) - (b60m - 2.0 * b60s), 0)) - 1)) IS NULL THEN NULL ELSE least(greatest((10.0 * (2.0 * ((close - (b60m - 2.0 * b60s)) / nullif((b60m + 2.0 * b60s) - (b60m - 2.0 * b60s), 0)) - 1)), -20.0), 20.0) END AS forecast, next_day_returns FROM sw
)
SELECT * FROM sweep WHERE forecast IS NOT NULL AND next_day_returns IS NOT NULL
