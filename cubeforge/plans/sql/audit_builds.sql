-- Fact partitions of clean lines, declared designs, and the latest
-- successful build of each design per partition.
parts AS (
  SELECT measure_group, order_year AS partition_year, max(load_ts) AS last_load_ts, count(*) AS n
  FROM clean GROUP BY ALL
),
designs AS (SELECT DISTINCT measure_group, aggregation_name FROM agg_designs),
good AS (
  SELECT measure_group, partition_year, aggregation_name, max(built_at) AS last_built_at
  FROM agg_builds WHERE lower(trim(build_status)) = 'ok' GROUP BY ALL
),
audit AS (
  SELECT p.measure_group, p.partition_year, d.aggregation_name, g.last_built_at, p.last_load_ts,
         CASE WHEN g.last_built_at IS NULL THEN 'missing' WHEN g.last_built_at < p.last_load_ts THEN 'stale'
              ELSE 'current' END AS status, p.n
  FROM parts p JOIN designs d ON d.measure_group = p.measure_group
  LEFT JOIN good g ON g.measure_group = p.measure_group AND g.partition_year = p.partition_year
   AND g.aggregation_name = d.aggregation_name
)
