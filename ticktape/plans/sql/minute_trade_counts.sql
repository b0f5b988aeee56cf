-- Positive-size ticks per UTC minute that holds any tick.
SELECT make_timestamp(epoch_us("time") // 60000000 * 60000000) AS minute,
       count(*) FILTER (WHERE last_size > 0 AND NOT isnan(last_size))::BIGINT AS num_trades
FROM ticker GROUP BY 1
