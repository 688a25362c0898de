-- $filed = DATE '9999-12-31'
-- $traded = DATE '9999-12-31'
-- $shares = spanning_shares
-- $cumulative_q3 = false
SELECT ts_code, period,
       profit / nullif(shares, 0) AS income,
       profit_l / nullif(shares, 0) AS income_l,
       profit_u / nullif(shares, 0) AS income_u
FROM {{ current_statements: filed = $filed }}
JOIN {{ $shares: filed = $filed; traded = $traded }} USING (ts_code, period)
LEFT JOIN {{ forecast_quarter_bands: filed = $filed; cumulative_q3 = $cumulative_q3 }}
    USING (ts_code, period)
