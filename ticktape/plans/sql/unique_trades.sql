SELECT sequence, trade_id, price, last_size, time, product_id, side, open_24h, volume_24h, low_24h, high_24h, volume_30d,
  best_bid, best_bid_size, best_ask, best_ask_size
FROM ticker QUALIFY row_number() OVER (PARTITION BY product_id, trade_id ORDER BY sequence) = 1
