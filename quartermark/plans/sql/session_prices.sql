-- Positive prices on open days, with the day's number.
SELECT p.*, o.number
FROM {{ daily_prices: among = close > 0 }} p
JOIN {{ open_days }} o ON o.cal_date = p.trade_date
