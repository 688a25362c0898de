SELECT DISTINCT ts_code, end_date AS period, f.ann_date AS forecast_date, e.ann_date AS flash_date,
       least(net_profit_min, net_profit_max) * 10000 AS guidance_low,
       greatest(net_profit_min, net_profit_max) * 10000 AS guidance_high,
       n_income, if(n_income < guidance_low, 'below', 'above') AS direction
FROM valid_forecast f
JOIN valid_express e USING (ts_code, end_date)
WHERE net_profit_min IS NOT NULL AND net_profit_max IS NOT NULL
  AND e.ann_date - f.ann_date BETWEEN 0 AND 180
  AND n_income NOT BETWEEN guidance_low AND guidance_high
