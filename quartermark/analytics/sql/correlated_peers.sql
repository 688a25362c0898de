WITH gains AS MATERIALIZED (
    SELECT ts_code, market_segments_cust2 AS peer_group, number, gain
    FROM {{ session_returns: horizons = 1 }}
    JOIN market_segment USING (ts_code)
),
pairs AS (
    SELECT a.ts_code, b.ts_code AS peer_code, count(*) AS common_days,
           corr(a.gain, b.gain ORDER BY number) AS correlation
    FROM gains a
    JOIN gains b USING (peer_group, number)
    WHERE a.ts_code <> b.ts_code
    GROUP BY ALL
    HAVING count(*) >= 60 AND min(a.gain) < max(a.gain) AND min(b.gain) < max(b.gain)
)
SELECT ts_code,
       row_number() OVER (PARTITION BY ts_code ORDER BY correlation DESC, peer_code)::INT AS place,
       peer_code, common_days, correlation
FROM pairs
QUALIFY place <= 3
