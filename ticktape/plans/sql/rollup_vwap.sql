-- 5-minute VWAP series from the per-minute rollup, zero-filled.
WITH d AS (SELECT DISTINCT * FROM minute_partials),
hi AS (SELECT epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') // 60000000 * 60000000 AS hi),
r AS (SELECT epoch_us(minute) AS m, total_volume, total_volume_price, num_trades FROM d, hi WHERE epoch_us(minute) < hi.hi),
b AS (SELECT min(m) // 300000000 * 300000000 AS lo, (SELECT hi FROM hi) AS hi FROM r),
spine AS (SELECT unnest(range(lo, hi, 300000000)) AS m FROM b WHERE lo < hi),
v AS (SELECT m // 300000000 * 300000000 AS m, sum(total_volume) AS tv, sum(total_volume_price) AS tvp,
             sum(num_trades) AS n FROM r GROUP BY 1)
SELECT make_timestamp(spine.m) AS minute, coalesce(tv, 0) AS total_volume, coalesce(tvp, 0) AS total_volume_price,
       CASE WHEN coalesce(tv, 0) > 0 THEN tvp / tv ELSE 0.0 END AS vwap, coalesce(n, 0)::BIGINT AS num_trades
FROM spine LEFT JOIN v ON spine.m = v.m
