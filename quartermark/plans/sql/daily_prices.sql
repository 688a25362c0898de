-- The greatest close per security and day.
-- $among = true
SELECT ts_code, trade_date, max(close) AS price
FROM valid_daily
WHERE $among
GROUP BY ALL
