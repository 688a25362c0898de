SELECT *
FROM {{ valuation_report: earnings = closing_period_income;
                          days = SELECT max(trade_date) FROM valid_daily HAVING count(*) > 0 }}
