SELECT ts_code, price_date, price, total_share, float_share, ci_market_value, pe_fix
FROM {{ valued_figures }}
