-- Minutes where the stored rollup and bars recomputed from ticks disagree.
WITH r AS (SELECT epoch_us(minute) AS m, sum(total_volume) AS v, sum(num_trades) AS n
           FROM (SELECT DISTINCT * FROM minute_partials) GROUP BY 1),
t AS (SELECT epoch_us("time") // 60000000 * 60000000 AS m,
             coalesce(sum(CASE WHEN NOT isnan(last_size) THEN last_size END), 0) AS v,
             count(*) FILTER (WHERE last_size > 0 AND NOT isnan(last_size)) AS n
      FROM ticker GROUP BY 1),
j AS (SELECT coalesce(r.m, t.m) AS m, coalesce(r.v, 0) AS rv, coalesce(r.n, 0) AS rn,
             coalesce(t.v, 0) AS tv, coalesce(t.n, 0) AS tn
      FROM r FULL OUTER JOIN t ON r.m = t.m)
SELECT make_timestamp(m) AS minute, rv AS rollup_volume, rn::BIGINT AS rollup_trades,
       tv AS tick_volume, tn::BIGINT AS tick_trades
FROM j WHERE rn <> tn OR abs(rv - tv) >= 0.0001
