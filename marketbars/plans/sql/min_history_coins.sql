SELECT coin_id, count(*) AS bars FROM daily_bars WHERE coin_id IS NOT NULL GROUP BY coin_id HAVING count(*) >= 365
