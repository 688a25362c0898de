-- Rows with a price and a day, and their returns over the last 10 to 80 sessions.
SELECT r.*,
       (price - base[10]) / base[10] AS pd_10, (price - base[20]) / base[20] AS pd_20,
       (price - base[30]) / base[30] AS pd_30, (price - base[40]) / base[40] AS pd_40,
       (price - base[50]) / base[50] AS pd_50, (price - base[60]) / base[60] AS pd_60,
       (price - base[70]) / base[70] AS pd_70, (price - base[80]) / base[80] AS pd_80
FROM $rows r
LEFT JOIN {{ lookback_prices: days = SELECT DISTINCT $day FROM $rows }} b
    ON b.ts_code = r.ts_code AND b.day = r.$day
