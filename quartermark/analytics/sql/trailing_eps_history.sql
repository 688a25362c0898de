-- $earnings = rebuild_period_income
WITH terms AS (
    SELECT *, lag(period, 3) OVER w AS oldest_period,
           lag(income) OVER w AS second, lag(income_l) OVER w AS second_l,
           lag(income_u) OVER w AS second_u,
           lag(income, 2) OVER w AS third, lag(income, 3) OVER w AS fourth
    FROM {{ $earnings }}
    WINDOW w AS (PARTITION BY ts_code ORDER BY period)
)
SELECT ts_code, period, oldest_period,
       income + second + third + fourth AS sum_pre_quarter,
       income + second_l + third + fourth AS eps_l,
       income + second_u + third + fourth AS eps_u,
       income_l + second + third + fourth AS newest_eps_l,
       income_u + second + third + fourth AS newest_eps_u
FROM terms
