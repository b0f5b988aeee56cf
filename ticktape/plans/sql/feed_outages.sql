-- Maximal runs of at least two spine minutes without any tick.
WITH p AS (SELECT epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') AS as_of),
t AS (SELECT epoch_us("time") AS us FROM ticker, p WHERE epoch_us("time") <= p.as_of),
b AS (SELECT min(us) // 60000000 * 60000000 AS lo, (SELECT as_of FROM p) // 60000000 * 60000000 AS hi FROM t),
spine AS (SELECT unnest(range(lo, hi, 60000000)) AS m FROM b WHERE lo < hi),
active AS (SELECT DISTINCT us // 60000000 * 60000000 AS m FROM t),
s AS (SELECT spine.m FROM spine LEFT JOIN active ON spine.m = active.m WHERE active.m IS NULL),
g AS (SELECT m, m // 60000000 - row_number() OVER (ORDER BY m) AS grp FROM s)
SELECT make_timestamp(min(m)) AS outage_start, make_timestamp(max(m) + 60000000) AS outage_end,
       count(*)::BIGINT AS minutes
FROM g GROUP BY grp HAVING count(*) >= 2
