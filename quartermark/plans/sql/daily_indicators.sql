-- One whole row of ratios per security and day.
SELECT *
FROM valid_finaindicator
QUALIFY row_number() OVER (
    PARTITION BY ts_code, ann_date
    ORDER BY grossprofit_margin DESC, capital_rese_ps DESC, bps DESC, undist_profit_ps DESC,
             ocfps DESC, goodwill DESC) = 1
