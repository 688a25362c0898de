SELECT report_date,
       CASE grouping(market_segments_wind, market) WHEN 0 THEN 'board' WHEN 1 THEN 'sector'
            ELSE 'all' END AS grain,
       market_segments_wind AS sector, market, count(*) AS securities,
       count(*) FILTER (pd > 0) AS undervalued, sum(ci_market_value) AS market_value,
       sum(sum_pre_quarter * float_share) FILTER (price IS NOT NULL)
           / nullif(sum(price * float_share) FILTER (sum_pre_quarter IS NOT NULL), 0)
           AS earnings_yield,
       median(pd) AS median_pd
FROM {{ backfill_reports }}
GROUP BY report_date, ROLLUP (market_segments_wind, market)
