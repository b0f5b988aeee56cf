-- Volume, notional and positive-size count per UTC minute with ticks; NaN and NULL are missing.
SELECT make_timestamp(epoch_us("time") // 60000000 * 60000000) AS minute,
       coalesce(sum(CASE WHEN NOT isnan(last_size) THEN last_size END), 0) AS total_volume,
       coalesce(sum(CASE WHEN NOT isnan(last_size) AND NOT isnan(price) THEN last_size * price END), 0)
           AS total_volume_price,
       count(*) FILTER (WHERE last_size > 0 AND NOT isnan(last_size))::BIGINT AS num_trades
FROM ticker GROUP BY 1
