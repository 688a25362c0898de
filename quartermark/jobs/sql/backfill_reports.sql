SELECT *
FROM {{ valuation_report: days =
        SELECT cal_date FROM valid_trade_cal
        WHERE cal_date BETWEEN DATE '2020-08-01' AND (SELECT max(trade_date) FROM valid_daily) }}
