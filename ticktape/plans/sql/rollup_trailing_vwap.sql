-- Trailing 24-hour VWAP series from the per-minute rollup.
WITH v AS (SELECT epoch_us(minute) // 300000000 * 300000000 AS m, sum(total_volume) AS tv, sum(total_volume_price) AS tvp
           FROM (SELECT DISTINCT * FROM minute_partials) GROUP BY 1),
hi AS (SELECT epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') AS hi),
spine AS (SELECT unnest(range(hi - 86400000000, hi, 300000000)) AS m FROM hi)
SELECT make_timestamp(spine.m) AS vwap_period, CASE WHEN coalesce(tv, 0) > 0 THEN tvp / tv ELSE 0.0 END AS vwap
FROM spine LEFT JOIN v ON spine.m = v.m
