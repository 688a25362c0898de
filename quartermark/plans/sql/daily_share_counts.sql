-- One whole row of share counts per security and day, in single shares.
-- $traded = DATE '9999-12-31'
SELECT ts_code, trade_date, total_share * 10000 AS total_share, float_share * 10000 AS float_share
FROM valid_dailybasic d
WHERE trade_date <= $traded
QUALIFY row_number() OVER (
    PARTITION BY ts_code, trade_date ORDER BY d.total_share DESC, d.float_share DESC) = 1
