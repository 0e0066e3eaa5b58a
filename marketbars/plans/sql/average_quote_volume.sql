WITH stored_all AS (
  SELECT i.symbol, b.coin_id, b.opentime, b.openprice, b.highprice, b.lowprice, b.closeprice, b.volume
  FROM daily_bars b JOIN instruments i ON b.coin_id = i.id
),
avg_volume AS (SELECT symbol, avg(COALESCE(CAST(TRY_CAST(closeprice AS DECIMAL(16,8)) * TRY_CAST(volume AS DECIMAL(21,8)) AS DOUBLE), CAST(TRY_CAST(closeprice AS DECIMAL(38,8)) AS DOUBLE) * CAST(TRY_CAST(volume AS DECIMAL(28,8)) AS DOUBLE))) AS usdt_volume FROM stored_all WHERE ends_with(symbol, 'USDT') GROUP BY symbol)
SELECT symbol, usdt_volume FROM avg_volume
