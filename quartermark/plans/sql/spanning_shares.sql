-- The periods that the standard rebuild keeps, with their share count.
SELECT ts_code, period, shares
FROM {{ shares_at_period_end: filed = $filed; traded = $traded }}
WHERE status IN ('inside', 'before_first')
