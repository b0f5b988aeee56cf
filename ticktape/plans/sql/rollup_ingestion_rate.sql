-- Positive-size trades per minute read from the rollup, zero-filled up to as_of's minute.
WITH d AS (SELECT DISTINCT * FROM minute_partials),
v AS (SELECT epoch_us(minute) AS m, sum(num_trades) AS n FROM d GROUP BY 1),
b AS (SELECT (SELECT min(epoch_us(minute)) FROM minute_partials) AS lo,
             epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') // 60000000 * 60000000 AS hi),
spine AS (SELECT unnest(range(lo, hi, 60000000)) AS m FROM b WHERE lo < hi)
SELECT make_timestamp(spine.m) AS minute, coalesce(v.n, 0)::BIGINT AS num_trades
FROM spine LEFT JOIN v ON spine.m = v.m
