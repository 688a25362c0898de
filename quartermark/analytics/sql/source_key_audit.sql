FROM {{ feed_key_counts: feed = daily; key = trade_date }}
UNION ALL FROM {{ feed_key_counts: feed = dailybasic; key = trade_date }}
UNION ALL FROM {{ feed_key_counts: feed = income; key = ann_date, end_date, report_type }}
UNION ALL FROM {{ feed_key_counts: feed = forecast; key = ann_date, end_date }}
UNION ALL FROM {{ feed_key_counts: feed = express; key = ann_date, end_date }}
UNION ALL FROM {{ feed_key_counts: feed = finaindicator; key = ann_date }}
UNION ALL FROM {{ feed_key_counts: feed = pledge_stat; key = end_date }}
UNION ALL FROM {{ feed_key_counts: feed = stk_holdernumber; key = ann_date }}
