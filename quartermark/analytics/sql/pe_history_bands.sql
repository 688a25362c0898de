WITH observed AS MATERIALIZED (
    SELECT ts_code, trade_date, curr_pe FROM {{ point_in_time_valuations }} WHERE curr_pe > 0
),
month_ends AS (
    SELECT *
    FROM observed
    QUALIFY trade_date = max(trade_date)
        OVER (PARTITION BY ts_code, date_trunc('month', trade_date))
)
SELECT m.*, count(*) AS observations, min(o.curr_pe) AS pe_min, median(o.curr_pe) AS pe_median,
       max(o.curr_pe) AS pe_max, count(*) FILTER (o.curr_pe < m.curr_pe) / count(*) AS share_below
FROM month_ends m
JOIN observed o
    ON o.ts_code = m.ts_code AND o.trade_date BETWEEN m.trade_date - 364 AND m.trade_date
GROUP BY ALL
