SELECT ts_code, price_date AS trade_date, price, sum_pre_quarter, ci_market_value,
       curr_pe, val_m, pd
FROM {{ valued_figures: days = SELECT DISTINCT trade_date FROM valid_daily }}
WHERE price_date = report_date
