WITH {clean_lines},
unknown AS (
  SELECT measure_group, 'product' AS member_kind, product_key AS k, sales_amount FROM clean
  WHERE product_key NOT IN (SELECT product_key FROM products)
  UNION ALL
  SELECT measure_group, 'employee', employee_key, sales_amount FROM clean
  WHERE employee_key IS NOT NULL AND employee_key NOT IN (SELECT employee_key FROM employees)
)
SELECT measure_group, member_kind, CAST(count(DISTINCT k) AS BIGINT) AS distinct_keys,
       CAST(count(*) AS BIGINT) AS line_count, CAST(sum(sales_amount) AS DECIMAL(28,2)) AS sales_amount
FROM unknown GROUP BY measure_group, member_kind
