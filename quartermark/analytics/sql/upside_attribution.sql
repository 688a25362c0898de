-- Each of the 24 orders is walked through; `turns` says when each input switches.
WITH valued AS MATERIALIZED (
    SELECT v.ts_code, rebalance_date, next_date, pd, [price, float_share, co, trailing_eps] AS inputs
    FROM {{ point_in_time_valuations }} v
    JOIN {{ rebalance_days }} ON rebalance_date = v.trade_date
    ASOF JOIN {{ daily_share_counts }} c ON c.ts_code = v.ts_code AND c.trade_date <= v.trade_date
    WHERE pd IS NOT NULL
),
orders AS (
    SELECT [a, b, c, d] AS turns
    FROM range(4) w(a), range(4) x(b), range(4) y(c), range(4) z(d)
    WHERE list_unique([a, b, c, d]) = 4
),
paths AS (
    SELECT n.rebalance_date, n.ts_code, o.pd AS old_pd, n.pd AS new_pd, turns,
           [30 * pow(0.9, ln(x[1] * x[2] / 1e8 / 9) / ln(1.5)) * x[3] * x[4] / x[1] - 1
            FOR x IN [[if(turns[i] < done, n.inputs[i], o.inputs[i]) FOR i IN range(1, 5)]
                      FOR done IN range(5)]] AS upsides
    FROM valued o JOIN valued n ON n.ts_code = o.ts_code AND n.rebalance_date = o.next_date, orders
)
SELECT rebalance_date, ts_code, old_pd, new_pd,
       avg(upsides[turns[1] + 2] - upsides[turns[1] + 1]) AS price_effect,
       avg(upsides[turns[2] + 2] - upsides[turns[2] + 1]) AS shares_effect,
       avg(upsides[turns[3] + 2] - upsides[turns[3] + 1]) AS margin_effect,
       avg(upsides[turns[4] + 2] - upsides[turns[4] + 1]) AS earnings_effect
FROM paths
GROUP BY ALL
