-- The last open day of each month, and of the month after.
SELECT max(cal_date) AS rebalance_date,
       lead(max(cal_date)) OVER (ORDER BY max(cal_date)) AS next_date
FROM {{ open_days }}
GROUP BY date_trunc('month', cal_date)
