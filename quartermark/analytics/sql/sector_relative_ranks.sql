SELECT report_date, ts_code, sector,
       if(pd IS NULL, NULL, (rank() OVER (peers ORDER BY pd) - 1) / count(pd) OVER peers)
           AS pd_in_sector,
       if(pd IS NULL, NULL, (rank() OVER (everyone ORDER BY pd) - 1) / count(pd) OVER everyone)
           AS pd_in_market,
       if(pd_60 IS NULL, NULL, (rank() OVER (peers ORDER BY pd_60) - 1) / count(pd_60) OVER peers)
           AS momentum_in_sector,
       if(pd_60 IS NULL, NULL,
          (rank() OVER (everyone ORDER BY pd_60) - 1) / count(pd_60) OVER everyone)
           AS momentum_in_market
FROM (SELECT *, market_segments_wind AS sector FROM {{ backfill_reports }})
WINDOW peers AS (PARTITION BY report_date, sector), everyone AS (PARTITION BY report_date)
