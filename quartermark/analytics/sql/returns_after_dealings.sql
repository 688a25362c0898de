WITH entries AS (
    SELECT t.*, o.number
    FROM valid_stk_holdertrade t
    ASOF JOIN {{ open_days }} o ON o.cal_date > t.ann_date
    WHERE in_de IN ('IN', 'DE') AND change_vol > 0
)
SELECT market_segments_wind AS sector, in_de, horizon, count(*) AS dealings,
       count(DISTINCT ts_code) AS securities, avg(gain) AS mean_return,
       sum(gain * change_vol * start_price) / sum(change_vol * start_price) AS weighted_return
FROM entries
JOIN {{ session_returns: horizons = 10, 20, 40, 80 }} USING (ts_code, number)
LEFT JOIN market_segment USING (ts_code)
GROUP BY ALL
