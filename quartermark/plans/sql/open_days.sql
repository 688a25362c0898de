-- The open days, numbered from 1.
SELECT cal_date, row_number() OVER (ORDER BY cal_date) AS number
FROM valid_trade_cal
WHERE is_open = 1
