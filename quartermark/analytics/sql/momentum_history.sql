WITH closes AS {{ daily_prices }}
SELECT * FROM {{ with_past_returns: rows = closes; day = trade_date }}
