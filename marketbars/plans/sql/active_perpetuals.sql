WITH good AS (
  SELECT snapshot_id, fetched_at, body FROM exchange_info
  WHERE market = 'futures' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.symbols') = 'ARRAY'
),
latest AS (SELECT body FROM good ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1),
entries AS (
  SELECT json_extract(l.body, '$.symbols[' || g.i || ']') AS e
  FROM latest l, LATERAL (SELECT unnest(range(0, CAST(json_array_length(l.body, '$.symbols') AS BIGINT))) AS i) g
),
fields AS (
  SELECT CASE WHEN json_type(e, '$.symbol') = 'VARCHAR' THEN json_extract_string(e, '$.symbol') END AS symbol,
         CASE WHEN json_type(e, '$.status') = 'VARCHAR' THEN json_extract_string(e, '$.status') END AS status,
         CASE WHEN json_type(e, '$.contractType') = 'VARCHAR' THEN json_extract_string(e, '$.contractType') END AS contract_type,
         CASE WHEN json_type(e, '$.baseAsset') = 'VARCHAR' THEN json_extract_string(e, '$.baseAsset') END AS base_asset,
         CASE WHEN json_type(e, '$.quoteAsset') = 'VARCHAR' THEN json_extract_string(e, '$.quoteAsset') END AS quote_asset
  FROM entries WHERE json_type(e) = 'OBJECT'
),
active AS (SELECT DISTINCT symbol FROM fields WHERE symbol <> '' AND contract_type = 'PERPETUAL' AND status = 'TRADING')
SELECT symbol FROM active
