WITH {clean_lines},
visible AS (SELECT DISTINCT order_year FROM role_grants
            WHERE lower(trim(role_name)) = 'analyst_west' AND lower(trim(grant_kind)) = 'member'),
vl AS (SELECT * FROM internet_lines WHERE order_year IN (SELECT order_year FROM visible)),
cells AS (SELECT order_year, ship_year, sum(sales_amount) AS v FROM vl GROUP BY order_year, ship_year),
oy AS (SELECT calendar_year FROM years WHERE calendar_year IN (SELECT order_year FROM visible)),
grid AS (
  SELECT a.calendar_year AS order_year, b.calendar_year AS ship_year FROM oy a CROSS JOIN years b
  UNION ALL
  SELECT DISTINCT order_year, CAST(NULL AS INTEGER) FROM vl
  WHERE ship_year IS NULL AND order_year IN (SELECT calendar_year FROM oy)
)
SELECT g.order_year, g.ship_year, CAST(c.v AS DECIMAL(28,2)) AS internet_sales
FROM grid g LEFT JOIN cells c ON c.order_year = g.order_year AND c.ship_year IS NOT DISTINCT FROM g.ship_year
