-- Caps the largest securities one by one until the next largest fits under the cap.
WITH members AS (
    SELECT rebalance_date, ts_code, ci_market_value,
           5 / count(*) OVER (PARTITION BY rebalance_date) AS cap,
           (1 - cap * (row_number() OVER w - 1))
               / sum(ci_market_value) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS k
    FROM {{ point_in_time_valuations }}
    JOIN {{ rebalance_days }} ON rebalance_date = trade_date
    WHERE ci_market_value > 0
    WINDOW w AS (PARTITION BY rebalance_date ORDER BY ci_market_value DESC, ts_code)
),
scales AS (
    SELECT rebalance_date, first(k ORDER BY ci_market_value DESC, ts_code) AS scale
    FROM members
    WHERE k * ci_market_value <= cap
    GROUP BY rebalance_date
)
SELECT rebalance_date, ts_code, ci_market_value, least(cap, scale * ci_market_value) AS weight
FROM members
JOIN scales USING (rebalance_date)
