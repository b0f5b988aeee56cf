-- VWAP of valid ticks per 5-minute bucket over the trailing 24 hours: 288 rows.
WITH p AS (SELECT epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') AS as_of),
b AS (SELECT (as_of - 86400000000) // 300000000 * 300000000 AS lo, as_of // 300000000 * 300000000 AS hi, as_of FROM p),
spine AS (SELECT unnest(range(lo, hi, 300000000)) AS b FROM b),
v AS (SELECT epoch_us("time") // 300000000 * 300000000 AS b, sum(price * last_size) AS pv, sum(last_size) AS vol
      FROM ticker, b
      WHERE last_size > 0 AND NOT isnan(last_size) AND price > 0 AND NOT isnan(price)
        AND epoch_us("time") <= b.as_of
        AND epoch_us("time") // 300000000 * 300000000 >= b.as_of - 86400000000
      GROUP BY 1)
SELECT make_timestamp(spine.b) AS vwap_period,
       CASE WHEN coalesce(v.vol, 0) > 0 THEN v.pv / v.vol ELSE 0.0 END AS vwap
FROM spine LEFT JOIN v ON spine.b = v.b
