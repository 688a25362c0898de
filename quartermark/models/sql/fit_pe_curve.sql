WITH points AS (
    SELECT trade_date, ln(ci_market_value / 9) / ln(1.5) AS x, ln(curr_pe / co) AS y
    FROM {{ point_in_time_valuations }}
    WHERE curr_pe > 0 AND co > 0 AND ci_market_value > 0
)
SELECT trade_date, count(*) AS observations, exp(regr_intercept(y, x)) AS base_pe,
       exp(regr_slope(y, x)) AS decay, if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM points
GROUP BY trade_date
HAVING count(*) >= 3 AND count(DISTINCT x) >= 2
