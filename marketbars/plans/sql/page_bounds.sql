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
)
SELECT c.response_id, c.symbol, c.bar_interval, c.page_no,
       max(CASE WHEN c.pos = c.first_pos THEN c.opentime END) AS first_opentime,
       max(CASE WHEN c.pos = c.last_pos THEN c.opentime END) AS last_opentime,
       CAST(count(*) AS INTEGER) AS bars,
       CAST(max(json_array_length(p.body)) AS INTEGER) AS elements
FROM candles c JOIN pages p ON p.response_id = c.response_id
GROUP BY c.response_id, c.symbol, c.bar_interval, c.page_no
