WITH priced AS (
    SELECT t.ts_code, ann_date, in_de, change_vol * price AS worth
    FROM valid_stk_holdertrade t
    ASOF LEFT JOIN {{ daily_prices: among = close > 0 }} p
        ON p.ts_code = t.ts_code AND p.trade_date <= t.ann_date
    WHERE in_de IN ('IN', 'DE') AND change_vol > 0
)
SELECT ts_code, date_trunc('month', ann_date)::DATE AS month_start, count(*) AS dealings,
       count(*) - count(worth) AS unpriced,
       coalesce(sum(worth) FILTER (in_de = 'IN'), 0) AS bought_value,
       coalesce(sum(worth) FILTER (in_de = 'DE'), 0) AS sold_value,
       max(worth) AS largest_value, median(worth) AS median_value
FROM priced
GROUP BY ALL
