SELECT area, market_segments_wind AS sector, count(*) AS securities,
       count(*) FILTER (pledge_ratio > 0) AS pledged_securities,
       sum(pledge_ratio / 100 * total_share * price) AS pledged_value,
       sum(goodwill) FILTER (equity > 0) / sum(equity) FILTER (equity > 0 AND goodwill IS NOT NULL)
           AS goodwill_to_equity
FROM (SELECT *, dps * total_share AS equity FROM {{ valuation_report }})
GROUP BY ALL
