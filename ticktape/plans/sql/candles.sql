SELECT product_id, m AS interval_minutes, time_bucket(m * INTERVAL 1 MINUTE, time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS start,
  arg_min(price, (time, sequence)) AS open, max(price) AS high, min(price) AS low, arg_max(price, (time, sequence)) AS close,
  CAST(sum(CAST(last_size AS DECIMAL(38, 12))) AS DOUBLE) AS volume, count(*) AS num_trades
FROM (SELECT *, unnest([1, 5, 60, 1440])::BIGINT AS m FROM ticker
  WHERE last_size > 0 AND price > 0 AND NOT isnan(last_size) AND NOT isnan(price))
GROUP BY ALL
