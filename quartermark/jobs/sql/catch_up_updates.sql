SELECT ts_code, period, income, income_l, income_u
FROM {{ update_steps: after = DATE '2020-03-31'; traded = DATE '2020-03-31' }}
WHERE is_final
