SELECT ts_code, price, COLUMNS('pd_[0-9]+') FROM {{ valuation_report }}
