WITH versions AS (
    SELECT ts_code, end_date AS period, ann_date AS day, max(n_income_attr_p) AS amount
    FROM valid_income
    WHERE report_type = 2
    GROUP BY ALL
)
SELECT ts_code, period, year(period)::INT AS fiscal_year,
       list_position(['0331', '0630', '0930', '1231'], strftime(period, '%m%d'))::INT
           AS fiscal_quarter,
       count(*) AS versions,
       min(day) AS first_ann_date, first(amount ORDER BY day) AS first_profit,
       max(day) AS ann_date, last(amount ORDER BY day) AS profit,
       first_profit IS DISTINCT FROM profit AS restated
FROM versions
GROUP BY ts_code, period
