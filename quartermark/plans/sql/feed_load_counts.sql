-- How the rows of one raw feed divide into loaded and rejected ones.
WITH parsed AS (
    SELECT [$dates]::VARCHAR[] AS texts,
           [CASE WHEN regexp_full_match(t, '[0-9]{8}') AND t >= '00010101'
                 THEN try_strptime(t, '%Y%m%d')::DATE END FOR t IN texts] AS days,
           CASE WHEN list_count(texts) < len(texts) THEN 'missing'
                WHEN list_count(days) < len(days) THEN 'malformed'
                ELSE 'loaded' END AS outcome
    FROM $feed
)
SELECT '$feed' AS table_name, count(*) AS rows_read,
       count(*) FILTER (outcome = 'loaded') AS rows_loaded,
       count(*) FILTER (outcome = 'missing') AS rows_missing_date,
       count(*) FILTER (outcome = 'malformed') AS rows_malformed_date,
       min(list_min(days)) FILTER (outcome = 'loaded') AS first_date,
       max(list_max(days)) FILTER (outcome = 'loaded') AS last_date
FROM parsed
