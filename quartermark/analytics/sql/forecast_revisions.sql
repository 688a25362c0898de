WITH versions AS (
    SELECT ts_code, end_date AS period, ann_date, (net_profit_min + net_profit_max) * 5000 AS middle
    FROM valid_forecast
    WHERE middle IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ts_code, end_date, ann_date
        ORDER BY net_profit_min DESC, net_profit_max DESC) = 1
)
SELECT v.ts_code, v.period, v.ann_date, p.ann_date AS previous_date,
       row_number() OVER (PARTITION BY v.ts_code, v.period ORDER BY v.ann_date)::INT AS revision,
       v.middle, p.middle AS previous_middle,
       ['down', 'same', 'up'][2 + sign(v.middle - p.middle)] AS direction,
       (v.middle - p.middle) / nullif(abs(p.middle), 0) AS relative_change
FROM versions v
ASOF JOIN versions p ON p.ts_code = v.ts_code AND p.period = v.period AND p.ann_date < v.ann_date
