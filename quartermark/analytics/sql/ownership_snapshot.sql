SELECT ts_code, pledge_ratio, holder_number, trade_ann_date, trade_num FROM {{ latest_figures }}
