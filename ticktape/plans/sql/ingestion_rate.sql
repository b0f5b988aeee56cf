-- Positive-size ticks per minute, zero-filled, from the first tick's minute to the current minute.
WITH p AS (SELECT epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') AS as_of),
t AS (SELECT epoch_us("time") AS us, last_size FROM ticker, p WHERE epoch_us("time") <= p.as_of),
b AS (SELECT min(us) // 60000000 * 60000000 AS lo, (SELECT as_of FROM p) // 60000000 * 60000000 AS hi FROM t),
spine AS (SELECT unnest(range(lo, hi, 60000000)) AS m FROM b WHERE lo < hi),
c AS (SELECT us // 60000000 * 60000000 AS m,
             count(*) FILTER (WHERE last_size > 0 AND NOT isnan(last_size)) AS n
      FROM t GROUP BY 1)
SELECT make_timestamp(spine.m) AS minute, coalesce(c.n, 0)::BIGINT AS num_rows
FROM spine LEFT JOIN c ON spine.m = c.m
