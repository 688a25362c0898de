-- Returns from each open day to the one so many sessions later, given prices on exactly both.
SELECT a.ts_code, a.number, a.trade_date AS start_date, a.price AS start_price, horizon,
       b.trade_date AS end_date, (b.price - a.price) / a.price AS gain
FROM (SELECT *, unnest([$horizons]) AS horizon FROM {{ session_prices }}) a
JOIN {{ session_prices }} b ON b.ts_code = a.ts_code AND b.number = a.number + horizon
