WITH {clean_lines},
cells AS (
  SELECT category, order_year,
         sum(CASE WHEN measure_group = 'Internet Sales' THEN sales_amount END) AS v
  FROM cat_lines GROUP BY category, order_year
)
SELECT m.category, y.calendar_year, CAST(c.v AS DECIMAL(28,2)) AS internet_sales,
       CAST(p.v AS DECIMAL(28,2)) AS sales_2022
FROM cat_members m CROSS JOIN years y
LEFT JOIN cells c ON c.category IS NOT DISTINCT FROM m.category AND c.order_year = y.calendar_year
LEFT JOIN cells p ON p.category IS NOT DISTINCT FROM m.category AND p.order_year = 2022
