SELECT 'instruments' AS table_name, 'missing' AS check_name, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'instruments', 'id_null', count(*) FILTER (WHERE id IS NULL) FROM instruments
UNION ALL SELECT 'instruments', 'symbol_null', count(*) FILTER (WHERE symbol IS NULL) FROM instruments
UNION ALL SELECT 'instruments', 'id_repeated', count(*) - count(DISTINCT id) FROM instruments
UNION ALL SELECT 'daily_bars', 'missing', 0
UNION ALL SELECT 'daily_bars', 'coin_id_null', count(*) FILTER (WHERE coin_id IS NULL) FROM daily_bars
UNION ALL SELECT 'daily_bars', 'coin_id_unknown', count(*) FROM daily_bars
  WHERE coin_id IS NOT NULL AND coin_id NOT IN (SELECT id FROM instruments WHERE id IS NOT NULL)
UNION ALL SELECT 'daily_bars', 'value_null', count(*) FILTER (WHERE opentime IS NULL OR openprice IS NULL
  OR highprice IS NULL OR lowprice IS NULL OR closeprice IS NULL OR volume IS NULL) FROM daily_bars
UNION ALL SELECT 'daily_bars', 'key_repeated', count(*) - count(DISTINCT (coin_id, opentime)) FROM daily_bars WHERE coin_id IS NOT NULL
UNION ALL SELECT 'daily_bars', 'row_repeated', (SELECT count(*) FROM daily_bars) - (SELECT count(*) FROM (SELECT DISTINCT * FROM daily_bars))
