-- The row that each announcement proposes, from the statements and shares known on its day.
WITH announced AS (
    SELECT * FROM (
        SELECT ts_code, end_date AS period, ann_date, 1 AS step,
               net_profit_min * 10000 AS amount, net_profit_max * 10000 AS upper_amount
        FROM valid_forecast
        UNION ALL
        SELECT ts_code, end_date, ann_date, 2, n_income, NULL FROM valid_express
        UNION ALL
        SELECT ts_code, end_date, ann_date, 3, n_income_attr_p, NULL
        FROM valid_income WHERE report_type = 2
    )
    QUALIFY row_number() OVER (
        PARTITION BY ts_code, period, ann_date, step ORDER BY amount DESC, upper_amount DESC) = 1
),
visible AS (
    SELECT a.*, s.amount AS profit, (s.period, s.ann_date) AS recency,
           if(NOT $corrected OR year(s.period) = year(a.period), strftime(s.period, '%m%d'), NULL)
               AS ending
    FROM announced a
    LEFT JOIN (SELECT * FROM announced WHERE step = 3) s
        ON s.ts_code = a.ts_code AND s.ann_date <= a.ann_date
    WHERE a.ann_date > $after AND a.ann_date <= $through AND a.step IN ($steps)
),
known AS (
    SELECT ts_code, period, ann_date, step, amount, upper_amount,
           first(profit ORDER BY recency DESC) AS newest,
           first(profit ORDER BY recency DESC) FILTER (ending = '0331') AS q1,
           first(profit ORDER BY recency DESC) FILTER (ending = '0630') AS q2,
           first(profit ORDER BY recency DESC) FILTER (ending = '0930') AS q3
    FROM visible
    GROUP BY ALL
),
figures AS (
    SELECT k.*, nullif(c.total_share, 0) AS shares,
           CASE strftime(period, '%m%d')
               WHEN '0331' THEN 0
               WHEN '0630' THEN q1
               WHEN '0930' THEN if($corrected, q1 + q2, 0)
               WHEN '1231' THEN q1 + q2 + q3
           END AS earlier
    FROM known k
    ASOF LEFT JOIN {{ daily_share_counts }} c
        ON c.ts_code = k.ts_code AND c.trade_date <= k.ann_date
)
SELECT ts_code, period, ann_date, step,
       CASE step
           WHEN 1 THEN newest / if($per_share, shares, 1)
           WHEN 2 THEN (amount - earlier) / shares
           WHEN 3 THEN amount / if($per_share, shares, 1)
       END AS income,
       (amount - earlier) / shares AS income_l,
       (upper_amount - earlier) / shares AS income_u
FROM figures
