WITH settings AS (
    FROM (VALUES (20), (30), (40)) b(base_pe),
         (VALUES (80), (90), (100)) d(decay_pct),
         (VALUES (20), (30), (40)) m(margin_pivot_pct)
),
members AS (
    SELECT *, avg(forward_return) OVER (PARTITION BY rebalance_date) AS market_return
    FROM {{ rebalance_members }}
),
picked AS (
    SELECT settings.*, rebalance_date, count(*) AS n, avg(forward_return) AS gain,
           any_value(market_return) AS market_return
    FROM settings, members
    WHERE trailing_eps > 0
      AND base_pe * pow(decay_pct / 100, ln(ci_market_value / 9) / ln(1.5))
          * (co + 0.3 - margin_pivot_pct / 100) * trailing_eps > price
    GROUP BY ALL
)
SELECT settings.*, coalesce(sum(n), 0)::BIGINT AS picks, count(n) AS months,
       avg(gain) AS mean_return, avg(gain - market_return) AS mean_excess
FROM settings
LEFT JOIN picked USING (base_pe, decay_pct, margin_pivot_pct)
GROUP BY ALL
