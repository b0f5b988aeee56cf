-- Evaluation times where the alert state differs from the minute before, plus the first.
WITH p AS (SELECT epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') AS as_of),
t AS (SELECT (epoch_us("time") + 59999999) // 60000000 * 60000000 AS tc FROM ticker, p WHERE epoch_us("time") <= p.as_of),
b AS (SELECT min(tc) AS lo, (SELECT as_of FROM p) // 60000000 * 60000000 AS last FROM t),
spine AS (SELECT unnest(range(lo, last + 60000000, 60000000)) AS m FROM b WHERE lo <= last),
c AS (SELECT tc AS m, count(*) AS n FROM t GROUP BY 1),
s AS (SELECT spine.m, CASE WHEN c.n IS NULL THEN 'firing' ELSE 'normal' END AS state
      FROM spine LEFT JOIN c ON spine.m = c.m),
l AS (SELECT m, state, lag(state) OVER (ORDER BY m) AS before FROM s)
SELECT make_timestamp(m) AS eval_time, state FROM l WHERE before IS NULL OR before <> state
