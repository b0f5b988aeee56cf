-- The liveness alert at every whole minute T: ticks with T - 60 s < time <= T.
WITH p AS (SELECT epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') AS as_of),
t AS (SELECT (epoch_us("time") + 59999999) // 60000000 * 60000000 AS tc FROM ticker, p WHERE epoch_us("time") <= p.as_of),
b AS (SELECT min(tc) AS lo, (SELECT as_of FROM p) // 60000000 * 60000000 AS last FROM t),
spine AS (SELECT unnest(range(lo, last + 60000000, 60000000)) AS m FROM b WHERE lo <= last),
c AS (SELECT tc AS m, count(*) AS n FROM t GROUP BY 1)
SELECT make_timestamp(spine.m) AS eval_time, coalesce(c.n, 0)::BIGINT AS n,
       CASE WHEN coalesce(c.n, 0) < 1 THEN 'firing' ELSE 'normal' END AS state
FROM spine LEFT JOIN c ON spine.m = c.m
