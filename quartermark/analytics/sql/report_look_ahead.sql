WITH periods AS (
    SELECT ts_code, period, first_ann_date
    FROM {{ rebuild_period_income }}
    JOIN {{ single_quarter_profits }} USING (ts_code, period)
)
SELECT report_date, count(*) AS securities,
       count(*) FILTER (first_ann_date > report_date) AS unannounced,
       avg(first_ann_date - report_date) FILTER (first_ann_date > report_date) AS mean_days_early
FROM {{ backfill_reports }} r
ASOF JOIN periods p ON p.ts_code = r.ts_code AND p.period <= r.report_date
WHERE val_m IS NOT NULL
GROUP BY report_date
