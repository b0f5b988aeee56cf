-- The tick rows with sequence and time renamed, top of book reordered.
SELECT sequence AS sequence_id, trade_id, price, last_size, make_timestamp(epoch_us("time")) AS trade_time,
       product_id, side, open_24h, volume_24h, low_24h, high_24h, volume_30d,
       best_bid, best_ask, best_bid_size, best_ask_size
FROM ticker
