SELECT market_segments_wind AS sector,
       row_number() OVER (PARTITION BY sector ORDER BY pd DESC, ts_code)::INT AS place,
       ts_code, name, price, val_m, pd, pd_l, pd_20
FROM {{ valuation_report }}
WHERE sum_pre_quarter > 0 AND pd > 0
QUALIFY place <= 10
