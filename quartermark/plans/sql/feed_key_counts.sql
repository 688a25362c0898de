-- The repeats, conflicts and unknown securities of one feed.
WITH variants AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM valid_$feed)
    GROUP BY ts_code, $key),
orphans AS (SELECT ts_code FROM valid_$feed ANTI JOIN basic USING (ts_code))
SELECT '$feed' AS table_name,
       count(*) AS row_count,
       (SELECT count(*) FROM variants) AS key_count,
       count(*) - (SELECT coalesce(sum(n), 0)::BIGINT FROM variants) AS repeated_rows,
       (SELECT count(*) FROM variants WHERE n > 1) AS conflicting_keys,
       (SELECT count(*) FROM orphans) AS orphan_rows,
       (SELECT count(DISTINCT ts_code) FROM orphans) AS orphan_codes
FROM valid_$feed
