SELECT ts_code, ann_date, grossprofit_margin, cust_parm_1, co,
       capital_rese_ps, dps, undist_profit_ps, ocfps, goodwill
FROM {{ valued_figures }}
