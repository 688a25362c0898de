-- The latest figures with trailing earnings and the valuation.
-- $days = SELECT DATE '2020-08-28'
-- $earnings = rebuild_period_income
SELECT f.*, t.sum_pre_quarter, t.eps_l, t.eps_u,
       price * float_share / 1e8 AS ci_market_value,
       CASE WHEN ci_market_value > 0 THEN 30 * pow(0.9, ln(ci_market_value / 9) / ln(1.5)) END
           AS pe_fix,
       grossprofit_margin - 0.3 AS cust_parm_1,
       1 + cust_parm_1 AS co,
       pe_fix * co AS co_pe,
       price / nullif(sum_pre_quarter, 0) AS curr_pe,
       price / nullif(eps_l, 0) AS curr_pe_l,
       price / nullif(eps_u, 0) AS curr_pe_u,
       co_pe * sum_pre_quarter AS val_m,
       co_pe * eps_l AS val_l,
       co_pe * eps_u AS val_u,
       (val_m - price) / nullif(price, 0) AS pd,
       (val_l - price) / nullif(price, 0) AS pd_l,
       (val_u - price) / nullif(price, 0) AS pd_u
FROM {{ latest_figures: days = $days }} f
ASOF LEFT JOIN {{ trailing_eps_history: earnings = $earnings }} t
    ON t.ts_code = f.ts_code AND t.period <= f.report_date
