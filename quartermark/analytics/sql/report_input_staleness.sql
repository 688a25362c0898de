WITH seen AS (
    SELECT 'daily' AS source_table, ts_code, trade_date AS seen_on FROM valid_daily
    UNION SELECT 'dailybasic', ts_code, trade_date FROM valid_dailybasic
    UNION SELECT 'finaindicator', ts_code, ann_date FROM valid_finaindicator
    UNION SELECT 'pledge_stat', ts_code, end_date FROM valid_pledge_stat
    UNION SELECT 'stk_holdernumber', ts_code, ann_date FROM valid_stk_holdernumber
    UNION SELECT 'stk_holdertrade', ts_code, ann_date FROM valid_stk_holdertrade
),
grid AS (
    SELECT cal_date AS report_date, ts_code,
           unnest(['daily', 'dailybasic', 'finaindicator', 'pledge_stat', 'stk_holdernumber',
                   'stk_holdertrade']) AS source_table
    FROM {{ trading_days }}
    LEFT JOIN basic ON true
)
SELECT report_date, g.source_table, count(seen_on) AS covered,
       count(g.ts_code) - count(seen_on) AS uncovered,
       avg(report_date - seen_on) AS mean_age_days, max(report_date - seen_on)::INT AS max_age_days
FROM grid g
ASOF LEFT JOIN seen s
    ON s.source_table = g.source_table AND s.ts_code = g.ts_code AND s.seen_on <= g.report_date
GROUP BY ALL
