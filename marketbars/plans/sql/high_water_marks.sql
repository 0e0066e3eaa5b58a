SELECT coin_id, max(opentime) AS last_opentime FROM daily_bars WHERE coin_id IS NOT NULL GROUP BY coin_id
