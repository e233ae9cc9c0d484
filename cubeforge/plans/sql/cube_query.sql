WITH {clean_lines},
months AS (
  SELECT calendar_year, month_number, row_number() OVER (ORDER BY calendar_year, month_number) AS nth
  FROM (SELECT DISTINCT calendar_year, month_number FROM calendar_days)
),
cells AS (
  SELECT lower(trim(p.subcategory)) AS subcategory, m.nth,
         sum(sales_amount) FILTER (measure_group = 'Internet Sales') AS i,
         sum(sales_amount) FILTER (measure_group = 'Reseller Sales') AS r,
         sum(order_quantity) AS q, count(*) AS n
  FROM clean c JOIN calendar_days d ON d.full_date = c.order_date
  JOIN months m ON m.calendar_year = d.calendar_year AND m.month_number = d.month_number
  LEFT JOIN products p ON p.product_key = c.product_key
  GROUP BY ALL
),
grid AS (SELECT * FROM (SELECT DISTINCT subcategory FROM cells), months)
SELECT g.subcategory, CAST(g.calendar_year AS INTEGER) AS calendar_year, CAST(g.month_number AS INTEGER) AS month_number,
       CAST(c.i AS DECIMAL(28,2)) AS internet_sales, CAST(c.r AS DECIMAL(28,2)) AS reseller_sales,
       CAST(c.q AS BIGINT) AS order_quantity, c.n AS line_count, CAST(b.i AS DECIMAL(28,2)) AS previous_internet_sales
FROM grid g
LEFT JOIN cells c ON c.subcategory IS NOT DISTINCT FROM g.subcategory AND c.nth = g.nth
LEFT JOIN cells b ON b.subcategory IS NOT DISTINCT FROM g.subcategory AND b.nth = g.nth - 1
WHERE c.n IS NOT NULL OR b.i IS NOT NULL
