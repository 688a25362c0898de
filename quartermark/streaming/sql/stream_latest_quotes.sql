WITH p AS (
    FROM {{ daily_prices }} QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ts_code)
),
c AS (
    FROM {{ daily_share_counts }} QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ts_code)
)
SELECT ts_code, p.trade_date AS price_date, price, c.trade_date AS share_date,
       total_share, float_share, price * float_share / 1e8 AS ci_market_value
FROM p
FULL JOIN c USING (ts_code)
