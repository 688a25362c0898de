-- $filed = DATE '9999-12-31'
-- $traded = DATE '9999-12-31'
WITH spans AS (
    SELECT ts_code, total_share, min(trade_date) AS first_day, max(trade_date) AS last_day
    FROM valid_dailybasic
    WHERE trade_date <= $traded
    GROUP BY ALL
),
placed AS (
    SELECT ts_code, period, min(first_day) AS listed, max(last_day) AS last_seen,
           count(*) FILTER (period BETWEEN first_day AND last_day) AS matches,
           first(total_share ORDER BY first_day DESC, total_share DESC)
               FILTER (period BETWEEN first_day AND last_day) AS inside_count,
           first(total_share ORDER BY first_day, total_share DESC) AS first_count
    FROM {{ current_statements: filed = $filed }}
    LEFT JOIN spans USING (ts_code)
    GROUP BY ts_code, period
)
SELECT ts_code, period,
       CASE WHEN matches > 0 THEN 'inside'
            WHEN listed IS NULL THEN 'no_shares'
            WHEN period < listed THEN 'before_first'
            WHEN period > last_seen THEN 'after_last'
            ELSE 'between' END AS status,
       matches,
       CASE status WHEN 'inside' THEN inside_count WHEN 'before_first' THEN first_count END * 10000
           AS shares
FROM placed
