SELECT ts_code, period, income, income_l, income_u FROM {{ update_steps }} WHERE is_final
