WITH stored AS (
  SELECT i.symbol, b.coin_id, b.opentime, b.openprice, b.highprice, b.lowprice, b.closeprice, b.volume
  FROM daily_bars b JOIN instruments i ON b.coin_id = i.id
),
marks AS (SELECT coin_id, max(opentime) AS mark FROM stored GROUP BY coin_id)
SELECT s.opentime, s.symbol, s.coin_id FROM stored s JOIN marks m ON m.coin_id = s.coin_id AND s.opentime = m.mark
