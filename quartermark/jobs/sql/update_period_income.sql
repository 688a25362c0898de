-- $day = DATE '2020-08-28'
-- $start = rebuild_period_income
-- $corrected = false
-- $per_share = false
SELECT ts_code, period, income, income_l, income_u
FROM {{ update_steps: start = $start; after = $day - 1; traded = $day; through = $day;
                      corrected = $corrected; per_share = $per_share }}
WHERE is_final
