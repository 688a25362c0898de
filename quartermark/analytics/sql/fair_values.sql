SELECT ts_code, price, co_pe, curr_pe, curr_pe_l, curr_pe_u, val_m, val_l, val_u, pd, pd_l, pd_u
FROM {{ valued_figures }}
