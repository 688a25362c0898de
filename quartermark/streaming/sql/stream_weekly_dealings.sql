SELECT ts_code, date_trunc('week', ann_date)::DATE AS week_start, count(*) AS dealings,
       coalesce(sum(change_vol) FILTER (in_de = 'IN'), 0) AS bought,
       coalesce(sum(change_vol) FILTER (in_de = 'DE'), 0) AS sold,
       bought - sold AS net_volume, max(ann_date) AS last_ann_date
FROM valid_stk_holdertrade
GROUP BY ts_code, week_start
