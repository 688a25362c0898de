-- $filed = DATE '9999-12-31'
-- $cumulative_q3 = false
WITH guidance AS (
    SELECT *
    FROM valid_forecast
    WHERE ann_date <= $filed
    QUALIFY row_number() OVER (
        PARTITION BY ts_code, end_date
        ORDER BY ann_date DESC, net_profit_min DESC, net_profit_max DESC) = 1
),
years AS (
    SELECT ts_code, year(period) AS fiscal_year,
           coalesce(sum(profit) FILTER (strftime(period, '%m%d') = '0331'), 0) AS income_1,
           coalesce(sum(profit) FILTER (strftime(period, '%m%d') = '0630'), 0) AS income_2,
           coalesce(sum(profit) FILTER (strftime(period, '%m%d') = '0930'), 0) AS income_3
    FROM {{ current_statements: filed = $filed }}
    GROUP BY ALL
),
joined AS (
    SELECT g.*, income_1, income_2, income_3,
           CASE strftime(end_date, '%m%d')
               WHEN '0331' THEN 0
               WHEN '0630' THEN income_1
               WHEN '0930' THEN if($cumulative_q3, income_1 + income_2, 0)
               WHEN '1231' THEN income_1 + income_2 + income_3
           END AS earlier
    FROM guidance g
    LEFT JOIN years y ON y.ts_code = g.ts_code AND y.fiscal_year = year(g.end_date)
)
SELECT ts_code, end_date AS period, ann_date, income_1, income_2, income_3,
       net_profit_min * 10000 - earlier AS profit_l,
       net_profit_max * 10000 - earlier AS profit_u
FROM joined
