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
)
SELECT symbol, ts, close FROM aligned
