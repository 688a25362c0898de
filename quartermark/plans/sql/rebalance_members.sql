-- The valued securities of each completed month end, with their return until the next.
WITH valued AS MATERIALIZED {{ point_in_time_valuations }}
SELECT r.rebalance_date, v.*, (sold.price - v.price) / v.price AS forward_return
FROM {{ rebalance_days }} r
JOIN valued v ON v.trade_date = r.rebalance_date
ASOF JOIN valued sold ON sold.ts_code = v.ts_code AND sold.trade_date <= r.next_date
WHERE v.pd IS NOT NULL AND r.next_date <= (SELECT max(trade_date) FROM valid_daily)
