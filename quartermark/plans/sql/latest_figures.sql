-- Every security on each of some days, with its latest whole row of each dated feed.
-- $days = SELECT DATE '2020-08-28'
WITH grid AS (SELECT report_date, ts_code FROM ($days) days(report_date), basic),
pledges AS (
    SELECT ts_code, end_date, max(pledge_ratio) AS pledge_ratio FROM valid_pledge_stat GROUP BY ALL
),
holders AS (
    SELECT ts_code, ann_date, max(holder_num) AS holder_number
    FROM valid_stk_holdernumber
    GROUP BY ALL
),
lots AS (
    SELECT *
    FROM valid_stk_holdertrade
    QUALIFY row_number()
        OVER (PARTITION BY ts_code, ann_date ORDER BY in_de DESC, change_vol DESC) = 1
)
SELECT g.*, p.trade_date AS price_date, p.price, c.total_share, c.float_share,
       i.ann_date, i.grossprofit_margin / 100 AS grossprofit_margin, i.capital_rese_ps,
       i.bps AS dps,
       i.undist_profit_ps, i.ocfps, i.goodwill, e.pledge_ratio, h.holder_number,
       l.ann_date AS trade_ann_date,
       CASE WHEN l.in_de = 'IN' THEN l.change_vol
            WHEN l.in_de = 'DE' THEN -l.change_vol
            WHEN l.ann_date IS NOT NULL THEN 0 END AS trade_num
FROM grid g
ASOF LEFT JOIN {{ daily_prices }} p ON p.ts_code = g.ts_code AND p.trade_date <= g.report_date
ASOF LEFT JOIN {{ daily_share_counts }} c ON c.ts_code = g.ts_code AND c.trade_date <= g.report_date
ASOF LEFT JOIN {{ daily_indicators }} i ON i.ts_code = g.ts_code AND i.ann_date <= g.report_date
ASOF LEFT JOIN pledges e ON e.ts_code = g.ts_code AND e.end_date <= g.report_date
ASOF LEFT JOIN holders h ON h.ts_code = g.ts_code AND h.ann_date <= g.report_date
ASOF LEFT JOIN lots l ON l.ts_code = g.ts_code AND l.ann_date <= g.report_date
