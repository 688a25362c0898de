-- Each quarter's profit for the year so far, where all of its quarters are known.
WITH quarters AS (SELECT * FROM {{ single_quarter_profits }} WHERE fiscal_quarter IS NOT NULL)
SELECT q.ts_code, q.period, q.first_ann_date,
       list_reduce(list(e.profit ORDER BY e.period), lambda total, term: total + term) AS actual
FROM quarters q
JOIN quarters e ON e.ts_code = q.ts_code AND e.fiscal_year = q.fiscal_year AND e.period <= q.period
GROUP BY q.ts_code, q.period, q.first_ann_date, q.fiscal_quarter
HAVING count(e.profit) = q.fiscal_quarter
