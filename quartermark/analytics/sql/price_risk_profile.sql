WITH days AS (
    SELECT *, year(trade_date)::INT AS calendar_year,
           lag(price) OVER w AS previous, max(price) OVER w AS peak
    FROM {{ daily_prices: among = close > 0 }}
    WINDOW w AS (PARTITION BY ts_code, year(trade_date) ORDER BY trade_date)
)
SELECT ts_code, calendar_year, count(*) AS sessions,
       (arg_max(price, trade_date) - arg_min(price, trade_date)) / arg_min(price, trade_date)
           AS year_return,
       stddev_samp((price - previous) / previous) AS volatility,
       max((peak - price) / peak) AS max_drawdown
FROM days
GROUP BY ALL
