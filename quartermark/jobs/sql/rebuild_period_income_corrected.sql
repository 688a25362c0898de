-- $filed = DATE '9999-12-31'
-- $traded = DATE '9999-12-31'
SELECT *
FROM {{ rebuild_period_income:
        filed = $filed; traded = $traded; shares = latest_shares; cumulative_q3 = true }}
