WITH stated AS (
    SELECT ts_code, end_date AS period, n_income_attr_p AS stated_total
    FROM valid_income
    WHERE report_type = 1
    QUALIFY row_number() OVER (
        PARTITION BY ts_code, end_date ORDER BY ann_date DESC, n_income_attr_p DESC) = 1
)
SELECT ts_code, period, stated_total, actual AS sum_of_quarters,
       (actual - stated_total) / nullif(abs(stated_total), 0) AS relative_gap
FROM stated
JOIN {{ year_to_date_actuals }} USING (ts_code, period)
WHERE abs(actual - stated_total) > 0.005 * abs(stated_total)
