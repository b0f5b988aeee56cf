-- The 5-minute mart per product, zero-filled on the shared 5-minute spine.
WITH p AS (SELECT epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') AS as_of),
t AS (SELECT epoch_us("time") AS us, product_id, last_size, price FROM ticker, p WHERE epoch_us("time") <= p.as_of),
b AS (SELECT min(us) // 300000000 * 300000000 AS lo5, min(us) // 60000000 * 60000000 AS lo,
             (SELECT as_of FROM p) // 60000000 * 60000000 AS hi FROM t),
spine AS (SELECT unnest(range(lo5, hi, 300000000)) AS m FROM b WHERE lo < hi),
products AS (SELECT DISTINCT product_id FROM t),
v AS (SELECT us // 300000000 * 300000000 AS m, product_id,
             coalesce(sum(CASE WHEN NOT isnan(last_size) THEN last_size END), 0) AS tv,
             coalesce(sum(CASE WHEN NOT isnan(last_size) AND NOT isnan(price) THEN last_size * price END), 0) AS tvp,
             count(*) FILTER (WHERE last_size > 0 AND NOT isnan(last_size)) AS n
      FROM t GROUP BY 1, 2)
SELECT make_timestamp(spine.m) AS minute, products.product_id, coalesce(tv, 0) AS total_volume,
       coalesce(tvp, 0) AS total_volume_price,
       CASE WHEN coalesce(tv, 0) > 0 THEN tvp / tv ELSE 0.0 END AS vwap, coalesce(n, 0)::BIGINT AS num_trades
FROM spine CROSS JOIN products LEFT JOIN v ON spine.m = v.m AND products.product_id = v.product_id
