SELECT p.ts_code, p.trade_date, price, trailing_eps,
       price * float_share / 1e8 AS ci_market_value,
       1 + (grossprofit_margin / 100 - 0.3) AS co,
       price / nullif(trailing_eps, 0) AS curr_pe,
       CASE WHEN ci_market_value > 0
            THEN 30 * pow(0.9, ln(ci_market_value / 9) / ln(1.5)) * co * trailing_eps END AS val_m,
       (val_m - price) / price AS pd
FROM (SELECT * FROM {{ session_prices }} SEMI JOIN basic USING (ts_code)) p
ASOF LEFT JOIN {{ daily_share_counts }} c ON c.ts_code = p.ts_code AND c.trade_date <= p.trade_date
ASOF LEFT JOIN {{ daily_indicators }} i ON i.ts_code = p.ts_code AND i.ann_date <= p.trade_date
LEFT JOIN {{ point_in_time_eps }} e
    ON e.ts_code = p.ts_code
   AND p.trade_date BETWEEN e.valid_from AND coalesce(e.valid_to, DATE '9999-12-31')
