-- Ticks per product in the minute before as_of, and the alert state of each product.
SELECT product_id,
       count(*) FILTER (WHERE "time" > TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 60 SECOND)::BIGINT AS n,
       CASE WHEN count(*) FILTER (WHERE "time" > TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 60 SECOND) < 1
            THEN 'firing' ELSE 'normal' END AS state
FROM ticker
WHERE "time" <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
GROUP BY product_id
