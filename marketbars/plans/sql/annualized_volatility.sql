WITH RECURSIVE stored AS (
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
seeds AS (
  SELECT symbol, avg(close) FILTER (WHERE pos <= 8) AS s8, avg(close) FILTER (WHERE pos <= 64) AS s64
  FROM daily GROUP BY symbol
),
ema_rec AS (
  SELECT symbol, pos, CAST(NULL AS DOUBLE) AS e8, CAST(1 AS DOUBLE) AS w8,
         CAST(NULL AS DOUBLE) AS e64, CAST(1 AS DOUBLE) AS w64
  FROM daily WHERE pos = 1
  UNION ALL
  SELECT b.symbol, b.pos,
         CASE WHEN b.pos < 8 THEN NULL
             WHEN b.pos = 8 THEN s.s8
             WHEN r.e8 IS NULL THEN b.close
             WHEN b.close IS NULL THEN r.e8
             ELSE ((r.w8 * (1.0 - (CAST(2 AS DOUBLE) / 9))) * r.e8 + (CAST(2 AS DOUBLE) / 9) * b.close) / ((r.w8 * (1.0 - (CAST(2 AS DOUBLE) / 9))) + (CAST(2 AS DOUBLE) / 9)) END AS e8,
         CASE WHEN b.pos <= 8 OR r.e8 IS NULL THEN CAST(1 AS DOUBLE)
             WHEN b.close IS NULL THEN (r.w8 * (1.0 - (CAST(2 AS DOUBLE) / 9)))
             ELSE CAST(1 AS DOUBLE) END AS w8,
         CASE WHEN b.pos < 64 THEN NULL
             WHEN b.pos = 64 THEN s.s64
             WHEN r.e64 IS NULL THEN b.close
             WHEN b.close IS NULL THEN r.e64
             ELSE ((r.w64 * (1.0 - (CAST(2 AS DOUBLE) / 65))) * r.e64 + (CAST(2 AS DOUBLE) / 65) * b.close) / ((r.w64 * (1.0 - (CAST(2 AS DOUBLE) / 65))) + (CAST(2 AS DOUBLE) / 65)) END AS e64,
         CASE WHEN b.pos <= 64 OR r.e64 IS NULL THEN CAST(1 AS DOUBLE)
             WHEN b.close IS NULL THEN (r.w64 * (1.0 - (CAST(2 AS DOUBLE) / 65)))
             ELSE CAST(1 AS DOUBLE) END AS w64
  FROM ema_rec r JOIN daily b ON b.symbol = r.symbol AND b.pos = r.pos + 1
  JOIN seeds s ON s.symbol = b.symbol
),
ema_done AS (
  SELECT d.*, r.e8 AS ema_fast, r.e64 AS ema_slow
  FROM daily d JOIN ema_rec r ON r.symbol = d.symbol AND r.pos = d.pos
),
xover AS (
  SELECT *, ema_fast - ema_slow AS raw_forecast FROM ema_done
),
scaled AS (
  SELECT *, 10.0 * raw_forecast / nullif(avg(abs(raw_forecast)) OVER (PARTITION BY symbol), 0) AS adjusted_forecast,
         stddev_samp(returns) OVER (PARTITION BY symbol) AS sd
  FROM xover
),
study AS (
  SELECT *, CASE WHEN adjusted_forecast IS NULL THEN NULL ELSE least(greatest(adjusted_forecast, -20.0), 20.0) END AS forecast,
         sd * sqrt(365.0) AS annualized_risk,
         (100000.0 * 0.2) / nullif(close * (sd * sqrt(365.0)), 0) AS units,
         adjusted_forecast * (100000.0 * 1.0 * 0.2) / nullif(10.0 * close * sd * 19.0, 0) AS position_units
  FROM scaled
),
strat AS (
  SELECT *, units * returns AS vol_target_return,
         position_units * next_day_returns AS position_return,
         forecast / 10.0 * next_day_returns AS forecast_return
  FROM study
)
SELECT symbol, count(returns) AS return_days, stddev_samp(returns) * sqrt(365.0) AS annualized_risk,
       stddev_samp(vol_target_return) * sqrt(365.0) AS portfolio_volatility FROM strat GROUP BY symbol
