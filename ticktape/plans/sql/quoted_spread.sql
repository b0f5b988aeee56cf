WITH quotes AS (
  SELECT product_id, CAST(ceil(epoch_us(time) / 1000000) AS BIGINT) AS s,
    arg_max((best_ask - best_bid) / ((best_ask + best_bid) / 2), (time, sequence)) AS spread
  FROM ticker
  WHERE best_bid > 0 AND best_ask > 0 AND NOT isnan(best_bid) AND NOT isnan(best_ask) AND time < TIMESTAMPTZ '2026-04-01 00:00:00+00'
  GROUP BY ALL
), force AS (
  SELECT product_id, s, spread, lead(s, 1, epoch(TIMESTAMPTZ '2026-04-01 00:00:00+00')::BIGINT) OVER (PARTITION BY product_id ORDER BY s) AS e FROM quotes
), parts AS (
  SELECT product_id, h, spread, least(e, h + 3600) - greatest(s, h) AS n
  FROM (SELECT *, unnest(generate_series(s - s % 3600, e - 1, 3600)) AS h FROM force WHERE e > s)
)
SELECT product_id, to_timestamp(h) AS hour, CAST(sum(n) AS BIGINT) AS quoted_seconds, sum(n * spread) / sum(n) AS spread
FROM parts GROUP BY ALL
