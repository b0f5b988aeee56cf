-- Every minute from the first tick's minute up to, not including, as_of's minute.
WITH p AS (SELECT epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') AS as_of),
b AS (SELECT min(epoch_us("time")) // 60000000 * 60000000 AS lo, (SELECT as_of FROM p) // 60000000 * 60000000 AS hi
      FROM ticker, p WHERE epoch_us("time") <= p.as_of)
SELECT make_timestamp(unnest(range(lo, hi, 60000000))) AS minute, 0::BIGINT AS num_trades FROM b WHERE lo < hi
