WITH events AS (
    SELECT ts_code, period, outcome, o.number
    FROM {{ forecast_accuracy }}
    JOIN {{ single_quarter_profits }} USING (ts_code, period)
    ASOF JOIN {{ open_days }} o ON o.cal_date < first_ann_date
),
gains AS (
    SELECT *, avg(gain) OVER (PARTITION BY number, horizon) AS market_gain
    FROM {{ session_returns: horizons = 1, 10, 20 }}
)
SELECT period, outcome, horizon, count(*) AS event_count, avg(gain) AS mean_return,
       avg(gain - market_gain) AS mean_excess
FROM events
JOIN gains USING (ts_code, number)
GROUP BY ALL
