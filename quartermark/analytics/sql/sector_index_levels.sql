WITH members AS (
    SELECT r.ts_code, end_date AS trade_date, gain, start_price * float_share AS weight
    FROM {{ session_returns: horizons = 1 }} r
    ASOF JOIN {{ daily_share_counts }} c ON c.ts_code = r.ts_code AND c.trade_date <= r.start_date
    WHERE weight > 0 AND r.ts_code IN (SELECT ts_code FROM basic)
)
SELECT market_segments_wind AS sector, trade_date, count(*) AS members,
       sum(gain * weight) / sum(weight) AS index_return,
       1000 * product(1 + index_return)
           OVER (PARTITION BY sector ORDER BY trade_date) AS index_level
FROM members
LEFT JOIN market_segment USING (ts_code)
GROUP BY sector, trade_date
