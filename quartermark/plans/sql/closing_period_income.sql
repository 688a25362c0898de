-- The earnings table after the update of the last day with a price, all of it per share.
SELECT *
FROM {{ update_period_income: day = (SELECT max(trade_date) FROM valid_daily); per_share = true }}
