WITH days AS (
    SELECT *, lead(trade_date) OVER w AS next_date, lead(price) OVER w AS next_price,
           row_number() OVER w - row_number()
               OVER (PARTITION BY ts_code, pd > 0 ORDER BY trade_date)
               AS run
    FROM {{ point_in_time_valuations }}
    WHERE pd IS NOT NULL
    WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date)
)
SELECT ts_code, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS sessions,
       first(price ORDER BY trade_date) AS entry_price, max(pd) AS peak_pd,
       last(next_date ORDER BY trade_date) AS exit_date,
       (last(next_price ORDER BY trade_date) - entry_price) / entry_price AS episode_return
FROM days
WHERE pd > 0
GROUP BY ts_code, run
