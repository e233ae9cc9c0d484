WITH {clean_lines},
bought AS (
  SELECT l.customer_key, c.sales_order_number, c.sales_amount, c.order_year * 2 + c.order_semester - 1 AS s
  FROM clean c JOIN clean_latest l ON l.sales_order_number = c.sales_order_number AND l.line_number = c.line_number
  WHERE c.measure_group = 'Internet Sales' AND l.customer_key IS NOT NULL
),
dated AS (SELECT *, min(s) OVER (PARTITION BY customer_key) AS f FROM bought)
SELECT CAST(f // 2 AS INTEGER) AS cohort_year, CAST(f % 2 + 1 AS INTEGER) AS cohort_semester,
       CAST(s - f AS INTEGER) AS semesters_since, count(DISTINCT customer_key) AS customers,
       count(DISTINCT sales_order_number) AS orders, CAST(sum(sales_amount) AS DECIMAL(28,2)) AS sales_amount
FROM dated GROUP BY f, s
