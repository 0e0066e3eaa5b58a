SELECT * FROM (VALUES
  ('instruments', 1, 'id', 'BIGINT', false), ('instruments', 2, 'symbol', 'STRING', false),
  ('daily_bars', 1, 'coin_id', 'BIGINT', true), ('daily_bars', 2, 'opentime', 'BIGINT', false),
  ('daily_bars', 3, 'openprice', 'STRING', false), ('daily_bars', 4, 'highprice', 'STRING', false),
  ('daily_bars', 5, 'lowprice', 'STRING', false), ('daily_bars', 6, 'closeprice', 'STRING', false),
  ('daily_bars', 7, 'volume', 'STRING', false)) t(table_name, position, column_name, data_type, nullable)
