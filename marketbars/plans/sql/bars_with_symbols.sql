WITH stored AS (
  SELECT i.symbol, b.coin_id, b.opentime, b.openprice, b.highprice, b.lowprice, b.closeprice, b.volume
  FROM daily_bars b JOIN instruments i ON b.coin_id = i.id
)
SELECT * FROM stored
