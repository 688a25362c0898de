WITH errors AS (
    SELECT period, (n_income - actual) / abs(actual) AS miss,
           first_ann_date - e.ann_date AS lead_days
    FROM {{ year_to_date_actuals }} a
    JOIN valid_express e
        ON e.ts_code = a.ts_code AND e.end_date = period AND e.ann_date <= first_ann_date
    WHERE actual <> 0 AND n_income IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY a.ts_code, period ORDER BY e.ann_date DESC, n_income DESC) = 1
)
SELECT period, count(*) AS securities, avg(miss) AS mean_error,
       median(abs(miss)) AS median_abs_error, avg(lead_days) AS mean_lead_days
FROM errors
GROUP BY period
