-- Positive-size ticks per minute and product on the shared minute spine.
WITH p AS (SELECT epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') AS as_of),
t AS (SELECT epoch_us("time") AS us, product_id, last_size FROM ticker, p WHERE epoch_us("time") <= p.as_of),
b AS (SELECT min(us) // 60000000 * 60000000 AS lo, (SELECT as_of FROM p) // 60000000 * 60000000 AS hi FROM t),
spine AS (SELECT unnest(range(lo, hi, 60000000)) AS m FROM b WHERE lo < hi),
products AS (SELECT DISTINCT product_id FROM t),
c AS (SELECT us // 60000000 * 60000000 AS m, product_id,
             count(*) FILTER (WHERE last_size > 0 AND NOT isnan(last_size)) AS n
      FROM t GROUP BY 1, 2)
SELECT make_timestamp(spine.m) AS minute, products.product_id, coalesce(c.n, 0)::BIGINT AS num_rows
FROM spine CROSS JOIN products
LEFT JOIN c ON spine.m = c.m AND products.product_id = c.product_id
