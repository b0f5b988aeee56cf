-- Mart buckets whose trade count or volume disagree with control totals over all rows.
WITH p AS (SELECT epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') AS as_of),
t AS (SELECT epoch_us("time") AS us, last_size, price FROM ticker, p WHERE epoch_us("time") <= p.as_of),
b AS (SELECT min(us) // 300000000 * 300000000 AS lo5, min(us) // 60000000 * 60000000 AS lo,
             (SELECT as_of FROM p) // 60000000 * 60000000 AS hi FROM t),
spine AS (SELECT unnest(range(lo5, hi, 300000000)) AS m FROM b WHERE lo < hi),
v AS (SELECT us // 300000000 * 300000000 AS m,
             coalesce(sum(CASE WHEN NOT isnan(last_size) THEN last_size END), 0) AS tv,
             count(*) FILTER (WHERE last_size > 0 AND NOT isnan(last_size)) AS n,
             coalesce(sum(last_size), 0) AS cv, count(*) AS cn
      FROM t GROUP BY 1),
j AS (SELECT spine.m, coalesce(tv, 0) AS tv, coalesce(n, 0) AS n, coalesce(cv, 0) AS cv, coalesce(cn, 0) AS cn
      FROM spine LEFT JOIN v ON spine.m = v.m)
SELECT make_timestamp(m) AS minute, tv AS total_volume, n::BIGINT AS num_trades, cv AS control_volume,
       cn::BIGINT AS control_trades
FROM j WHERE n <> cn OR abs(tv - cv) >= 0.0001
