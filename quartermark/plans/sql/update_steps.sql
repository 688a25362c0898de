-- The daily updates carried out literally, one step after another. Each security's whole table is
-- listed after each of its turns; `written_in` is the turn that last wrote a row.
-- $start = rebuild_period_income
-- $after = DATE '0001-01-01' - 1
-- $traded = DATE '9999-12-31'
-- $through = DATE '9999-12-31'
-- $steps = 1, 2, 3
-- $corrected = false
-- $per_share = false
WITH RECURSIVE proposals AS MATERIALIZED (
    SELECT *, dense_rank() OVER (PARTITION BY ts_code ORDER BY ann_date, step) AS turn
    FROM {{ announced_rows: after = $after; through = $through; steps = $steps;
                            corrected = $corrected; per_share = $per_share }}
),
turns AS MATERIALIZED (
    SELECT ts_code, turn, step,
           list(struct_pack(period, income, income_l, income_u, ann_date, step, written_in := turn))
               AS arriving
    FROM proposals
    GROUP BY ts_code, turn, step
),
initial AS MATERIALIZED (
    SELECT ts_code,
           list(struct_pack(period, income, income_l, income_u,
                            ann_date := NULL::DATE, step := 0, written_in := 0::BIGINT)) AS stored
    FROM {{ $start: filed = $after; traded = $traded }}
    GROUP BY ts_code
),
states AS (
    SELECT ts_code, 0::BIGINT AS turn, coalesce(stored, []) AS stored
    FROM initial
    FULL JOIN (SELECT DISTINCT ts_code FROM turns) USING (ts_code)
    UNION ALL
    SELECT s.ts_code, t.turn,
           CASE WHEN t.step = 1
           THEN s.stored || [a FOR a IN arriving IF a.period NOT IN [r.period FOR r IN s.stored]]
           ELSE [r FOR r IN s.stored IF r.period NOT IN [a.period FOR a IN arriving]] || [
               struct_update(
                   a,
                   income_l := list_max(
                       [r FOR r IN s.stored IF NOT $corrected OR r.period = a.period]).income_l,
                   income_u := list_max(
                       [r FOR r IN s.stored IF NOT $corrected OR r.period = a.period]).income_u)
               FOR a IN arriving]
           END
    FROM states s
    JOIN turns t ON t.ts_code = s.ts_code AND t.turn = s.turn + 1
)
SELECT ts_code, turn, is_final, unnest(stored, recursive := true)
FROM (SELECT *, turn = max(turn) OVER (PARTITION BY ts_code) AS is_final FROM states)
