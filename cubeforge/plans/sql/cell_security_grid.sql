WITH {clean_lines},
cells AS (SELECT order_year, ship_year, sum(sales_amount) AS v FROM internet_lines GROUP BY order_year, ship_year),
grid AS (
  SELECT a.calendar_year AS order_year, b.calendar_year AS ship_year FROM years a CROSS JOIN years b
  UNION ALL
  SELECT DISTINCT order_year, CAST(NULL AS INTEGER) FROM internet_lines
  WHERE ship_year IS NULL AND order_year IN (SELECT calendar_year FROM years)
),
g2 AS (SELECT * FROM role_grants WHERE lower(trim(role_name)) = 'cell_reviewer' AND lower(trim(grant_kind)) = 'cell'),
shaped AS (
  SELECT g.order_year, g.ship_year, c.v,
         NOT EXISTS (SELECT 1 FROM g2 WHERE g2.order_year = g.order_year
                     AND (g2.ship_year IS NULL OR g2.ship_year = g.ship_year)) AS is_masked
  FROM grid g LEFT JOIN cells c ON c.order_year = g.order_year AND c.ship_year IS NOT DISTINCT FROM g.ship_year
)
SELECT order_year, ship_year, CAST(CASE WHEN is_masked THEN NULL ELSE v END AS DECIMAL(28,2)) AS internet_sales,
       is_masked
FROM shaped
