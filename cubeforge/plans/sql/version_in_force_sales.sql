WITH {clean_lines},
placed AS (
  SELECT c.*, v.product_key AS version_key, lower(trim(v.subcategory)) AS subcategory,
         row_number() OVER (PARTITION BY c.sales_order_number, c.line_number
                            ORDER BY v.valid_from DESC NULLS LAST, v.product_key DESC) AS choice
  FROM clean c LEFT JOIN products p ON p.product_key = c.product_key
  LEFT JOIN products v ON v.product_code = p.product_code AND v.valid_from <= c.order_date
                      AND (v.valid_to IS NULL OR v.valid_to > c.order_date)
)
SELECT subcategory, order_year,
       CAST(sum(sales_amount) FILTER (measure_group = 'Internet Sales') AS DECIMAL(28,2)) AS internet_sales,
       CAST(sum(sales_amount) FILTER (measure_group = 'Reseller Sales') AS DECIMAL(28,2)) AS reseller_sales,
       count(*) AS line_count, count(*) FILTER (version_key <> product_key) AS moved_lines
FROM placed WHERE choice = 1 GROUP BY subcategory, order_year
