SELECT ts_code, ann_date, count(*) AS dealings,
       coalesce(sum(change_vol) FILTER (in_de = 'IN'), 0) AS bought,
       coalesce(sum(change_vol) FILTER (in_de = 'DE'), 0) AS sold,
       bought - sold AS net_volume,
       sum(net_volume) OVER (w RANGE INTERVAL 89 DAYS PRECEDING) AS net_volume_90d,
       sum(net_volume) OVER w AS net_volume_to_date
FROM valid_stk_holdertrade
GROUP BY ts_code, ann_date
WINDOW w AS (PARTITION BY ts_code ORDER BY ann_date)
