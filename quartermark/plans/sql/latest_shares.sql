-- Each reported period's latest share count, or else its security's earliest.
-- $filed = DATE '9999-12-31'
-- $traded = DATE '9999-12-31'
WITH counts AS {{ daily_share_counts: traded = $traded }},
earliest AS (
    SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY ts_code ORDER BY trade_date) = 1
)
SELECT s.ts_code, s.period, if(c.trade_date IS NULL, e.total_share, c.total_share) AS shares
FROM {{ current_statements: filed = $filed }} s
JOIN earliest e ON e.ts_code = s.ts_code
ASOF LEFT JOIN counts c ON c.ts_code = s.ts_code AND c.trade_date <= s.period
