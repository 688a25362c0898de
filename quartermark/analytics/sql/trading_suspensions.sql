WITH quotes AS (SELECT * FROM {{ session_prices }} SEMI JOIN basic USING (ts_code)),
missed AS (
    SELECT ts_code, cal_date, number,
           number - row_number() OVER (PARTITION BY ts_code ORDER BY number) AS run
    FROM (SELECT ts_code, min(trade_date) AS listed FROM quotes GROUP BY ts_code)
    JOIN {{ open_days }} ON cal_date >= listed
    ANTI JOIN quotes USING (ts_code, number)
    WHERE cal_date <= (SELECT max(trade_date) FROM valid_daily)
),
runs AS (
    SELECT ts_code, min(cal_date) AS start_date, max(cal_date) AS end_date,
           count(*) AS sessions_missed, min(number) - 1 AS last_before,
           max(number) + 1 AS first_after
    FROM missed
    GROUP BY ts_code, run
)
SELECT r.ts_code, start_date, end_date, sessions_missed, a.trade_date AS resume_date,
       (a.price - b.price) / b.price AS resume_return
FROM runs r
JOIN quotes b ON b.ts_code = r.ts_code AND b.number = last_before
LEFT JOIN quotes a ON a.ts_code = r.ts_code AND a.number = first_after
