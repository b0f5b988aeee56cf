-- One row per rollup minute, partial rows summed, whole-row repeats counted once.
SELECT make_timestamp(epoch_us(minute)) AS minute, sum(total_volume) AS total_volume,
       sum(total_volume_price) AS total_volume_price, sum(num_trades)::BIGINT AS num_trades
FROM (SELECT DISTINCT * FROM minute_partials) GROUP BY 1
