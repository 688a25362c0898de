-- For each security and each of some days, a map from horizon to the non-zero close back then.
SELECT ts_code, day, map_from_entries(list((horizon, nullif(price, 0)))) AS base
FROM {{ lookback_days: days = $days }}
JOIN {{ daily_prices }} ON trade_date = lookback_date
GROUP BY ALL
