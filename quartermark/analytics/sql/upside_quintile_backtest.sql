WITH sorted AS (
    SELECT *, (1 + 5 * (row_number() OVER (w ORDER BY pd, ts_code) - 1) // count(*) OVER w)::INT
               AS quintile
    FROM {{ rebalance_members }}
    WINDOW w AS (PARTITION BY rebalance_date)
)
SELECT rebalance_date, quintile, count(*) AS securities, avg(pd) AS mean_pd,
       avg(forward_return) AS mean_return,
       product(1 + mean_return) OVER (PARTITION BY quintile ORDER BY rebalance_date) AS growth
FROM sorted
GROUP BY rebalance_date, quintile
