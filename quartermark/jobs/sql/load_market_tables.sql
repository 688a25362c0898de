FROM {{ feed_load_counts: feed = basic; dates = }}
UNION ALL FROM {{ feed_load_counts: feed = market_segment; dates = }}
UNION ALL FROM {{ feed_load_counts: feed = trade_cal; dates = cal_date }}
UNION ALL FROM {{ feed_load_counts: feed = daily; dates = trade_date }}
UNION ALL FROM {{ feed_load_counts: feed = dailybasic; dates = trade_date }}
UNION ALL FROM {{ feed_load_counts: feed = income; dates = ann_date, end_date }}
UNION ALL FROM {{ feed_load_counts: feed = forecast; dates = ann_date, end_date }}
UNION ALL FROM {{ feed_load_counts: feed = express; dates = ann_date, end_date }}
UNION ALL FROM {{ feed_load_counts: feed = finaindicator; dates = ann_date }}
UNION ALL FROM {{ feed_load_counts: feed = pledge_stat; dates = end_date }}
UNION ALL FROM {{ feed_load_counts: feed = stk_holdernumber; dates = ann_date }}
UNION ALL FROM {{ feed_load_counts: feed = stk_holdertrade; dates = ann_date }}
