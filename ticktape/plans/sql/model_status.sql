WITH bounds AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, min(time), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS first_minute,
    TIMESTAMPTZ '2026-04-01 00:00:00+00' AS as_of FROM ticker WHERE time <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
), spine AS (SELECT unnest(generate_series(first_minute, as_of - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS minute FROM bounds
), bars AS (SELECT DISTINCT time_bucket(INTERVAL 1 MINUTE, time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS minute FROM ticker
), mart AS (SELECT DISTINCT time_bucket(INTERVAL 5 MINUTE, minute, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS minute FROM spine)
SELECT 'staged_trades' AS relation, count(*) AS n_rows, min(time) AS first_time, max(time) AS last_time FROM ticker
UNION ALL SELECT 'minute_spine', count(*), min(minute), max(minute) FROM spine
UNION ALL SELECT 'minute_bars', count(*), min(minute), max(minute) FROM bars
UNION ALL SELECT 'vwap_5_minute', count(*), min(minute), max(minute) FROM mart
