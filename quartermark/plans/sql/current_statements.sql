-- The latest-announced single-quarter profit of each security and period.
-- $filed = DATE '9999-12-31'
SELECT ts_code, end_date AS period, n_income_attr_p AS profit
FROM valid_income
WHERE report_type = 2 AND ann_date <= $filed
QUALIFY row_number() OVER (
    PARTITION BY ts_code, end_date ORDER BY ann_date DESC, n_income_attr_p DESC) = 1
