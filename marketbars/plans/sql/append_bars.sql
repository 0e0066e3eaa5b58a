WITH pages AS (
  SELECT *, CASE WHEN http_status IS NULL THEN 'no_answer'
                 WHEN http_status <> 200 THEN 'http_status'
                 WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
                 WHEN json_type(body) <> 'ARRAY' THEN 'not_array' END AS reason
  FROM kline_responses
),
elems AS (
  SELECT p.*, CAST(g.i AS INTEGER) AS pos, json_extract(p.body, '$[' || g.i || ']') AS e
  FROM pages p, LATERAL (SELECT unnest(range(0, CAST(json_array_length(p.body) AS BIGINT))) AS i) g
  WHERE p.reason IS NULL
),
checked AS (
  SELECT *, coalesce(json_type(e) = 'ARRAY' AND json_array_length(e) >= 6
              AND json_type(e, '$[0]') IN ('UBIGINT', 'BIGINT')
              AND TRY_CAST(json_extract_string(e, '$[0]') AS BIGINT) IS NOT NULL
              AND json_type(e, '$[1]') = 'VARCHAR' AND json_type(e, '$[2]') = 'VARCHAR'
              AND json_type(e, '$[3]') = 'VARCHAR' AND json_type(e, '$[4]') = 'VARCHAR'
              AND json_type(e, '$[5]') = 'VARCHAR', false) AS accepted
  FROM elems
),
candles AS (
  SELECT response_id, run_id, market, endpoint, symbol, bar_interval, page_no, cursor_ms, cursor_kind,
         page_limit, fetched_at, pos,
         CAST(json_extract_string(e, '$[0]') AS BIGINT) AS opentime,
         json_extract_string(e, '$[1]') AS open, json_extract_string(e, '$[2]') AS high,
         json_extract_string(e, '$[3]') AS low, json_extract_string(e, '$[4]') AS close,
         json_extract_string(e, '$[5]') AS volume, e,
         max(pos) OVER (PARTITION BY response_id) AS last_pos,
         min(pos) OVER (PARTITION BY response_id) AS first_pos
  FROM checked WHERE accepted
),
chosen AS (
  SELECT response_id FROM (
    SELECT response_id, row_number() OVER (PARTITION BY market, symbol, bar_interval, cursor_kind, cursor_ms
                                           ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM pages WHERE reason IS NULL AND market = 'futures' AND bar_interval = '1d' AND cursor_kind = 'endTime') x WHERE rn = 1
),
h AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, opentime ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM candles WHERE response_id IN (SELECT response_id FROM chosen) AND pos < last_pos
),
perp AS (SELECT symbol, opentime, open, high, low, close, volume FROM h WHERE rn = 1),
ids AS (SELECT symbol, min(id) AS coin_id FROM instruments GROUP BY symbol)
SELECT i.coin_id, p.opentime, p.open AS openprice, p.high AS highprice, p.low AS lowprice, p.close AS closeprice, p.volume
FROM perp p JOIN ids i ON i.symbol = p.symbol
WHERE NOT EXISTS (SELECT 1 FROM daily_bars b WHERE b.coin_id = i.coin_id AND b.opentime = p.opentime)
