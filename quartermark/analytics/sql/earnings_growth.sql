WITH quarters AS (SELECT * FROM {{ single_quarter_profits }} WHERE fiscal_quarter IS NOT NULL),
compared AS (
    SELECT q.ts_code, q.period, q.profit,
           (q.profit - p.profit) / nullif(abs(p.profit), 0) AS qoq_growth,
           (q.profit - y.profit) / nullif(abs(y.profit), 0) AS yoy_growth,
           4 * q.fiscal_year + q.fiscal_quarter AS number
    FROM quarters q
    LEFT JOIN quarters p
        ON p.ts_code = q.ts_code AND p.period = last_day(q.period - INTERVAL 3 MONTH)
    LEFT JOIN quarters y
        ON y.ts_code = q.ts_code AND y.period = last_day(q.period - INTERVAL 1 YEAR)
),
runs AS (
    SELECT *, yoy_growth > 0 AS grew,
           number - row_number() OVER (PARTITION BY ts_code, yoy_growth > 0 ORDER BY number) AS run
    FROM compared
)
SELECT ts_code, period, profit, qoq_growth, yoy_growth,
       if(grew, row_number() OVER (PARTITION BY ts_code, grew, run ORDER BY number), 0)::INT
           AS growth_streak
FROM runs
