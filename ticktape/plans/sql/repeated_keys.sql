-- Sequence numbers and trade ids that occur in more than one tick row.
SELECT 'sequence' AS "column", sequence AS value, count(*)::BIGINT AS n_records
FROM ticker WHERE sequence IS NOT NULL GROUP BY sequence HAVING count(*) > 1
UNION ALL
SELECT 'trade_id', trade_id, count(*)::BIGINT FROM ticker WHERE trade_id IS NOT NULL GROUP BY trade_id HAVING count(*) > 1
