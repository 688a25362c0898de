WITH compared AS (
    SELECT ts_code, period, u.ts_code IS NULL AS only_rebuilt, r.ts_code IS NULL AS only_updated,
           [u.income, u.income_l, u.income_u] AS updated,
           [r.income, r.income_l, r.income_u] AS rebuilt
    FROM {{ catch_up_updates }} u
    FULL JOIN {{ rebuild_period_income }} r USING (ts_code, period)
),
judged AS (
    SELECT *,
           [coalesce(
                abs(updated[i] - rebuilt[i])
                    <= 1e-9 * greatest(1, abs(updated[i]), abs(rebuilt[i])),
                updated[i] IS NULL AND rebuilt[i] IS NULL)
            FOR i IN [1, 2, 3]] AS agrees
    FROM compared
)
SELECT ts_code, period,
       CASE WHEN only_updated THEN 'only_updated'
            WHEN only_rebuilt THEN 'only_rebuilt'
            WHEN NOT agrees[1] THEN 'income_differs'
            WHEN NOT (agrees[2] AND agrees[3]) THEN 'bounds_differ' END AS status,
       updated[1] AS updated_income, updated[2] AS updated_income_l, updated[3] AS updated_income_u,
       rebuilt[1] AS rebuilt_income, rebuilt[2] AS rebuilt_income_l, rebuilt[3] AS rebuilt_income_u
FROM judged
WHERE status IS NOT NULL
