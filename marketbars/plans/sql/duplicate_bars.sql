SELECT coin_id, opentime, count(*) AS copies,
       count(DISTINCT (openprice, highprice, lowprice, closeprice, volume)) AS distinct_values
FROM daily_bars WHERE coin_id IS NOT NULL GROUP BY coin_id, opentime HAVING count(*) > 1
