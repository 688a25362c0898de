SELECT * FROM basic LEFT JOIN market_segment USING (ts_code)
