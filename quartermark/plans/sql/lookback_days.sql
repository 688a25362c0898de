-- For each of some days, the open days 10 to 80 sessions earlier.
SELECT day, cal_date AS lookback_date,
       row_number() OVER (PARTITION BY day ORDER BY cal_date DESC)::INT AS horizon
FROM ($days) days(day)
JOIN {{ open_days }} ON cal_date < day
QUALIFY horizon IN (10, 20, 30, 40, 50, 60, 70, 80)
