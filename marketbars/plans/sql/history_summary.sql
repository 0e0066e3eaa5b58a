SELECT coin_id, count(*) AS bars, count(DISTINCT opentime) AS distinct_days,
       min(opentime) AS first_opentime, max(opentime) AS last_opentime
FROM daily_bars WHERE coin_id IS NOT NULL GROUP BY coin_id
