-- Message numbers a product's feed skipped, with the first arrival after each gap.
WITH d AS (SELECT product_id, sequence, min(received_at) AS resumed_at FROM feed_messages
           WHERE product_id IS NOT NULL AND sequence IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(sequence) OVER (PARTITION BY product_id ORDER BY sequence) AS prev FROM d)
SELECT product_id, prev AS prev_sequence, sequence AS next_sequence, (sequence - prev - 1)::BIGINT AS missing, resumed_at
FROM l WHERE sequence - prev > 1
