-- Tick rows whose price is NULL.
SELECT sequence, trade_id, price, last_size, make_timestamp(epoch_us("time")) AS "time", product_id, side,
       open_24h, volume_24h, low_24h, high_24h, volume_30d, best_bid, best_bid_size, best_ask, best_ask_size
FROM ticker WHERE price IS NULL
