WITH day_ends AS (
    SELECT *
    FROM {{ update_steps }}
    WHERE written_in = turn
    QUALIFY row_number() OVER (PARTITION BY ts_code, period, ann_date ORDER BY turn DESC) = 1
)
SELECT ts_code, period, ann_date AS valid_from,
       lead(ann_date) OVER (PARTITION BY ts_code, period ORDER BY ann_date) - 1 AS valid_to,
       ['forecast', 'express', 'statement'][step] AS source,
       income, income_l, income_u
FROM day_ends
