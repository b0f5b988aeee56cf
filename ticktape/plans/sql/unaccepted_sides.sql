-- Side values outside buy and sell, compared exactly.
SELECT side AS value, count(*)::BIGINT AS n_records FROM ticker
WHERE side IS NOT NULL AND side NOT IN ('buy', 'sell') GROUP BY side
