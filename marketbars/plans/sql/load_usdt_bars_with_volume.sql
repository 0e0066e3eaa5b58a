WITH stored AS (
  SELECT i.symbol, b.coin_id, b.opentime, b.openprice, b.highprice, b.lowprice, b.closeprice, b.volume
  FROM daily_bars b JOIN instruments i ON b.coin_id = i.id
)
SELECT symbol, make_timestamp((opentime // 1000) * 1000000) AS ts, TRY_CAST(closeprice AS DECIMAL(38,8)) AS closeprice, TRY_CAST(volume AS DECIMAL(28,8)) AS volume
FROM stored WHERE ends_with(symbol, 'USDT')
