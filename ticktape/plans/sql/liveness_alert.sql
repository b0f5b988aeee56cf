-- Ticks in the minute before as_of, and whether the alert fires.
SELECT count(*)::BIGINT AS n, CASE WHEN count(*) < 1 THEN 'firing' ELSE 'normal' END AS state
FROM ticker
WHERE "time" > TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 60 SECOND
  AND "time" <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
