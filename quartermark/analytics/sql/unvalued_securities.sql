WITH unvalued AS (SELECT * FROM {{ valuation_report }} WHERE pd IS NULL)
SELECT ts_code, name, 'price' AS missing_input FROM unvalued WHERE coalesce(price, 0) <= 0
UNION ALL SELECT ts_code, name, 'float_share' FROM unvalued WHERE coalesce(float_share, 0) <= 0
UNION ALL SELECT ts_code, name, 'gross_margin' FROM unvalued WHERE grossprofit_margin IS NULL
UNION ALL SELECT ts_code, name, 'trailing_earnings' FROM unvalued WHERE sum_pre_quarter IS NULL
