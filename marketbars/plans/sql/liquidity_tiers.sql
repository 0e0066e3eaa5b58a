WITH stored_all AS (
  SELECT i.symbol, b.coin_id, b.opentime, b.openprice, b.highprice, b.lowprice, b.closeprice, b.volume
  FROM daily_bars b JOIN instruments i ON b.coin_id = i.id
),
avg_volume AS (SELECT symbol, avg(COALESCE(CAST(TRY_CAST(closeprice AS DECIMAL(16,8)) * TRY_CAST(volume AS DECIMAL(21,8)) AS DOUBLE), CAST(TRY_CAST(closeprice AS DECIMAL(38,8)) AS DOUBLE) * CAST(TRY_CAST(volume AS DECIMAL(28,8)) AS DOUBLE))) AS usdt_volume FROM stored_all WHERE ends_with(symbol, 'USDT') GROUP BY symbol),
edges AS (SELECT quantile_cont(usdt_volume, [0.0, 0.25, 0.5, 0.75, 1.0]) AS e FROM avg_volume),
tiers AS (
  SELECT v.symbol, v.usdt_volume,
         CASE WHEN len(list_distinct(e.e)) < 5 THEN error('liquidity quartile edges are not unique')
              ELSE 'Q' || CAST(greatest(len(list_filter(e.e, lambda x: x < v.usdt_volume)) - 1, 0) + 1 AS VARCHAR) END AS volume_quantile
  FROM avg_volume v, edges e
)
SELECT symbol, usdt_volume, volume_quantile FROM tiers
