WITH counts AS (SELECT * FROM {{ daily_share_counts }} WHERE total_share > 0),
steps AS (
    SELECT p.ts_code, p.trade_date, price, lag(c.trade_date) OVER w AS counted_on,
           total_share / lag(total_share) OVER w AS growth, price / lag(price) OVER w AS price_move
    FROM (SELECT * FROM {{ session_prices }} SEMI JOIN basic USING (ts_code)) p
    ASOF LEFT JOIN counts c ON c.ts_code = p.ts_code AND c.trade_date <= p.trade_date
    WINDOW w AS (PARTITION BY p.ts_code ORDER BY p.trade_date)
),
candidates AS (
    SELECT *, abs(ln(price_move * ratio)) AS misfit,
           (ratio >= 1.15 OR ratio <= 1 / 1.15) AND misfit < abs(ln(price_move)) AS is_explained
    FROM (SELECT *, first(growth) OVER (PARTITION BY ts_code, counted_on ORDER BY trade_date DESC)
                        AS ratio
          FROM steps)
),
splits AS (
    SELECT ts_code, trade_date, price,
           CASE WHEN is_explained AND row_number() OVER best = 1 THEN ratio END AS split_ratio
    FROM candidates
    WINDOW best AS (PARTITION BY ts_code, counted_on, is_explained ORDER BY misfit, trade_date)
)
SELECT *, price / coalesce(product(split_ratio) OVER later, 1) AS adjusted_price
FROM splits
WINDOW later AS (
    PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
