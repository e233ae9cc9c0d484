WITH raw_lines AS (
  SELECT DISTINCT *, false AS is_after FROM order_lines WHERE load_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  UNION ALL SELECT DISTINCT *, true FROM order_lines
),
ranked AS (
  SELECT *, rank() OVER w AS place, count(*) OVER (PARTITION BY is_after, sales_order_number, line_number, load_ts) AS same_time
  FROM raw_lines WINDOW w AS (PARTITION BY is_after, sales_order_number, line_number ORDER BY load_ts DESC)
),
states AS (
  SELECT is_after, sales_order_number AS o, line_number AS l, sales_amount AS s, order_quantity AS q,
         CASE lower(trim(channel)) WHEN 'internet' THEN 'Internet Sales' ELSE 'Reseller Sales' END AS g,
         CAST(year(order_date) AS INTEGER) AS y, CAST(month(order_date) AS INTEGER) AS m
  FROM ranked
  WHERE place = 1 AND same_time = 1 AND order_date IS NOT NULL AND lower(trim(channel)) IN ('internet', 'reseller')
),
per_line AS (  -- a line that moves has one row per month
  SELECT g, y, m, o, l, count(*) FILTER (NOT is_after) AS b, count(*) FILTER (is_after) AS a,
         sum(s) FILTER (NOT is_after) AS sb, sum(s) FILTER (is_after) AS sa,
         sum(q) FILTER (NOT is_after) AS qb, sum(q) FILTER (is_after) AS qa
  FROM states GROUP BY ALL
)
SELECT g AS measure_group, y AS order_year, m AS order_month, CAST(sum(sb) AS DECIMAL(28,2)) AS sales_before,
       CAST(sum(sa) AS DECIMAL(28,2)) AS sales_after, CAST(sum(b) AS BIGINT) AS lines_before,
       CAST(sum(a) AS BIGINT) AS lines_after, count(*) FILTER (b = 0) AS added_lines, count(*) FILTER (a = 0) AS removed_lines,
       count(*) FILTER (a = 1 AND b = 1 AND (sa IS DISTINCT FROM sb OR qa IS DISTINCT FROM qb)) AS revised_lines
FROM per_line GROUP BY g, y, m
