SELECT a.ts_code, period, f.ann_date AS forecast_date,
       least(net_profit_min, net_profit_max) * 10000 AS guidance_low,
       greatest(net_profit_min, net_profit_max) * 10000 AS guidance_high,
       actual,
       CASE WHEN actual < guidance_low THEN 'below' WHEN actual > guidance_high THEN 'above'
            ELSE 'within' END AS outcome,
       (actual - (guidance_low + guidance_high) / 2)
           / nullif(abs(guidance_low + guidance_high) / 2, 0)
           AS surprise
FROM {{ year_to_date_actuals }} a
JOIN valid_forecast f
    ON f.ts_code = a.ts_code AND f.end_date = period AND f.ann_date < first_ann_date
WHERE net_profit_min IS NOT NULL AND net_profit_max IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY a.ts_code, period
    ORDER BY f.ann_date DESC, net_profit_min DESC, net_profit_max DESC) = 1
