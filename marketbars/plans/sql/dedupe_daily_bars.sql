WITH ranked_rows AS (
  SELECT coin_id, opentime, openprice, highprice, lowprice, closeprice, volume,
         row_number() OVER (PARTITION BY coin_id, opentime
           ORDER BY TRY_CAST(volume AS DECIMAL(28,8)) DESC NULLS LAST,
                    TRY_CAST(closeprice AS DECIMAL(38,8)) DESC NULLS LAST,
                    TRY_CAST(highprice AS DECIMAL(38,8)) DESC NULLS LAST,
                    openprice COLLATE "binary", highprice COLLATE "binary", lowprice COLLATE "binary",
                    closeprice COLLATE "binary", volume COLLATE "binary") AS rn
  FROM daily_bars WHERE coin_id IS NOT NULL
)
SELECT coin_id, opentime, openprice, highprice, lowprice, closeprice, volume FROM ranked_rows WHERE rn = 1
