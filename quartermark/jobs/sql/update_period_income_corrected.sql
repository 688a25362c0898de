SELECT *
FROM {{ update_period_income:
        start = rebuild_period_income_corrected; corrected = true; per_share = true }}
