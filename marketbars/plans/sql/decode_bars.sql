SELECT coin_id, make_timestamp((opentime // 1000) * 1000000) AS ts,
       CAST(TRY_CAST(openprice AS DECIMAL(38,8)) AS DOUBLE) AS open,
       CAST(TRY_CAST(highprice AS DECIMAL(38,8)) AS DOUBLE) AS high,
       CAST(TRY_CAST(lowprice AS DECIMAL(38,8)) AS DOUBLE) AS low,
       CAST(TRY_CAST(closeprice AS DECIMAL(38,8)) AS DOUBLE) AS close,
       CAST(TRY_CAST(volume AS DECIMAL(28,8)) AS DOUBLE) AS volume
FROM daily_bars
