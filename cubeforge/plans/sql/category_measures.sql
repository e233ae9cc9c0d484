WITH {clean_lines},
cells AS (
  SELECT category,
         sum(CASE WHEN measure_group = 'Internet Sales' THEN sales_amount END) AS i,
         sum(CASE WHEN measure_group = 'Reseller Sales' THEN sales_amount END) AS r,
         sum(order_quantity) AS q, count(*) AS n
  FROM cat_lines GROUP BY category
)
SELECT m.category, CAST(c.i AS DECIMAL(28,2)) AS internet_sales, CAST(c.r AS DECIMAL(28,2)) AS reseller_sales,
       CAST(c.q AS BIGINT) AS order_quantity, CAST(c.n AS BIGINT) AS line_count
FROM cat_members m LEFT JOIN cells c ON c.category IS NOT DISTINCT FROM m.category
