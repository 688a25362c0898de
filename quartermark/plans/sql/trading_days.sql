-- The open days from the first through the last day with a price.
SELECT cal_date
FROM {{ open_days }}
WHERE cal_date >= (SELECT min(trade_date) FROM valid_daily)
  AND cal_date <= (SELECT max(trade_date) FROM valid_daily)
