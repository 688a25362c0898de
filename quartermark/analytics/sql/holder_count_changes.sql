WITH counts AS (
    SELECT ts_code, ann_date, max(holder_num) AS holder_number,
           lag(ann_date) OVER w AS previous_date, lag(holder_number) OVER w AS previous_number
    FROM valid_stk_holdernumber
    WHERE holder_num > 0
    GROUP BY ts_code, ann_date
    WINDOW w AS (PARTITION BY ts_code ORDER BY ann_date)
)
SELECT h.ts_code, h.ann_date, holder_number, previous_date,
       (holder_number - previous_number) / previous_number AS holder_change,
       float_share / holder_number AS float_per_holder,
       CASE WHEN previous_date IS NOT NULL THEN (
           SELECT coalesce(sum(d.net_volume), 0)
           FROM {{ net_dealings_rolling }} d
           WHERE d.ts_code = h.ts_code AND d.ann_date > h.previous_date AND d.ann_date <= h.ann_date
       ) END AS net_volume
FROM counts h
ASOF LEFT JOIN {{ daily_share_counts }} c ON c.ts_code = h.ts_code AND c.trade_date <= h.ann_date
