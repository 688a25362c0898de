-- The report's 46 columns, in the order that its readers expect.
-- $days = SELECT DATE '2020-08-28'
-- $earnings = rebuild_period_income
WITH valued AS MATERIALIZED {{ valued_figures: days = $days; earnings = $earnings }}
SELECT report_date, ts_code, name,
       sum_pre_quarter, eps_l, eps_u,
       curr_pe, curr_pe_l, curr_pe_u, price,
       val_m, val_l, val_u, pd, pd_l, pd_u,
       ci_market_value, pe_fix, co_pe, total_share, float_share,
       grossprofit_margin, cust_parm_1, co,
       capital_rese_ps, dps, undist_profit_ps, ocfps,
       pledge_ratio, goodwill,
       market_segments_wind, market_segments_cust1, market_segments_cust2, market, area,
       pd_10, pd_20, pd_30, pd_40, pd_50, pd_60, pd_70, pd_80,
       holder_number, trade_ann_date, trade_num
FROM {{ with_past_returns: rows = valued; day = report_date }}
JOIN {{ security_universe }} USING (ts_code)
