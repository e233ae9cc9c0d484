WITH {clean_lines},
cells AS (SELECT order_year, ship_year, sum(sales_amount) AS v FROM internet_lines GROUP BY order_year, ship_year),
grid AS (
  SELECT a.calendar_year AS order_year, b.calendar_year AS ship_year FROM years a CROSS JOIN years b
  UNION ALL
  SELECT DISTINCT order_year, CAST(NULL AS INTEGER) FROM internet_lines
  WHERE ship_year IS NULL AND order_year IN (SELECT calendar_year FROM years)
)
SELECT g.order_year, g.ship_year, CAST(c.v AS DECIMAL(28,2)) AS internet_sales
FROM grid g LEFT JOIN cells c ON c.order_year = g.order_year AND c.ship_year IS NOT DISTINCT FROM g.ship_year
