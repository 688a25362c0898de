SELECT c.cal_date, h.horizon::INT AS horizon, l.lookback_date
FROM valid_trade_cal c
CROSS JOIN range(10, 81, 10) h(horizon)
LEFT JOIN {{ lookback_days: days = SELECT cal_date FROM valid_trade_cal }} l
    ON l.day = c.cal_date AND l.horizon = h.horizon
