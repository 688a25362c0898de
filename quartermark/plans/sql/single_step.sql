-- What one step of a day does to the table rebuilt from the filings before that day.
-- $day = DATE '2020-08-28'
WITH stored AS {{ rebuild_period_income: filed = $day - 1; traded = $day }},
newest AS (
    SELECT * FROM stored QUALIFY row_number() OVER (PARTITION BY ts_code ORDER BY period DESC) = 1
)
SELECT a.ts_code, a.period, a.income,
       if(a.step = 1, a.income_l, n.income_l) AS income_l,
       if(a.step = 1, a.income_u, n.income_u) AS income_u,
       CASE WHEN s.period IS NULL THEN 'inserted' WHEN a.step = 1 THEN 'skipped' ELSE 'replaced' END
           AS action
FROM {{ announced_rows: after = $day - 1; through = $day; steps = $step;
                        corrected = false; per_share = false }} a
LEFT JOIN stored s ON s.ts_code = a.ts_code AND s.period = a.period
LEFT JOIN newest n ON n.ts_code = a.ts_code
