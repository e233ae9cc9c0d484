WITH {clean_lines},
cur AS (
  SELECT product_code, lower(trim(category)) AS category FROM (
    SELECT *, count(*) FILTER (WHERE valid_to IS NULL) OVER (PARTITION BY product_code) AS open_versions,
           row_number() OVER (PARTITION BY product_code ORDER BY valid_from DESC, product_key DESC) AS by_time,
           row_number() OVER (PARTITION BY product_code ORDER BY (valid_to IS NULL) DESC, valid_from DESC,
                              product_key DESC) AS by_open
    FROM products)
  WHERE (open_versions = 1 AND by_open = 1) OR (open_versions <> 1 AND by_time = 1)
),
sums AS (
  SELECT p.product_code,
         sum(CASE WHEN c.measure_group = 'Internet Sales' THEN c.sales_amount END) AS i,
         sum(CASE WHEN c.measure_group = 'Reseller Sales' THEN c.sales_amount END) AS r,
         sum(c.order_quantity) AS q, count(*) AS n
  FROM clean c JOIN products p ON p.product_key = c.product_key
  GROUP BY p.product_code
)
SELECT s.product_code, cur.category, CAST(s.i AS DECIMAL(28,2)) AS internet_sales,
       CAST(s.r AS DECIMAL(28,2)) AS reseller_sales, CAST(s.q AS BIGINT) AS order_quantity,
       CAST(s.n AS BIGINT) AS line_count
FROM sums s LEFT JOIN cur ON cur.product_code = s.product_code
