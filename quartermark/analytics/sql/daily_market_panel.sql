WITH panel_days AS {{ trading_days }}
SELECT report_date, ts_code, price_date, price, total_share, float_share, grossprofit_margin,
       pledge_ratio, holder_number, trade_ann_date, trade_num
FROM {{ latest_figures: days = FROM panel_days }}
