WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY ts_code ORDER BY trade_date)
              - row_number() OVER (PARTITION BY ts_code, total_share ORDER BY trade_date) AS run
    FROM {{ daily_share_counts }}
    WHERE total_share IS NOT NULL
)
SELECT ts_code, min(trade_date) AS valid_from, lead(min(trade_date)) OVER w - 1 AS valid_to,
       total_share AS shares, count(*) AS days_seen,
       total_share / nullif(lag(total_share) OVER w, 0) AS change_ratio
FROM days
GROUP BY ts_code, total_share, run
WINDOW w AS (PARTITION BY ts_code ORDER BY min(trade_date))
