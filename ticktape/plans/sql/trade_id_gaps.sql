-- Consecutive distinct trade ids of a product more than one apart.
WITH d AS (SELECT DISTINCT product_id, trade_id FROM ticker WHERE trade_id IS NOT NULL),
l AS (SELECT product_id, lag(trade_id) OVER (PARTITION BY product_id ORDER BY trade_id) AS prev, trade_id AS nxt FROM d)
SELECT product_id, prev AS prev_trade_id, nxt AS next_trade_id, (nxt - prev - 1)::BIGINT AS missing
FROM l WHERE nxt - prev > 1
