WITH signals AS (
    SELECT rebalance_date, forward_return,
           unnest(['upside', 'earnings_yield', 'size', 'margin']) AS signal_name,
           unnest([pd, trailing_eps / price, ci_market_value, co]) AS signal
    FROM {{ rebalance_members }}
),
ranks AS (
    SELECT rebalance_date, signal_name,
           (rank() OVER (w ORDER BY signal) + count(*) OVER (w ORDER BY signal)) / 2 AS x,
           (rank() OVER (w ORDER BY forward_return) + count(*) OVER (w ORDER BY forward_return)) / 2
               AS y
    FROM signals
    WINDOW w AS (PARTITION BY rebalance_date, signal_name)
)
SELECT rebalance_date, signal_name, count(*) AS securities,
       CASE WHEN count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END
           AS rank_correlation
FROM ranks
GROUP BY ALL
