WITH statements AS (
    SELECT * FROM valid_income WHERE report_type = 2 AND end_date <= ann_date
),
seen AS (
    SELECT d.ts_code, d.valid_from, s.end_date AS period, s.n_income_attr_p AS profit
    FROM (SELECT DISTINCT ts_code, ann_date AS valid_from FROM statements) d
    JOIN statements s ON s.ts_code = d.ts_code AND s.ann_date <= d.valid_from
    QUALIFY row_number() OVER (
        PARTITION BY d.ts_code, valid_from, period ORDER BY s.ann_date DESC, profit DESC) = 1
),
known AS (
    SELECT ts_code, valid_from, max(period) AS latest_period,
           list(profit / nullif(shares, 0) ORDER BY period DESC) AS eps
    FROM seen
    LEFT JOIN {{ latest_shares }} USING (ts_code, period)
    GROUP BY ALL
)
SELECT ts_code, valid_from,
       lead(valid_from) OVER (PARTITION BY ts_code ORDER BY valid_from) - 1 AS valid_to,
       latest_period, eps[1] + eps[2] + eps[3] + eps[4] AS trailing_eps
FROM known
