WITH {clean_lines}
SELECT order_year AS calendar_year, order_semester AS calendar_semester, category,
       CAST(sum(sales_amount) AS DECIMAL(28,2)) AS sales_amount,
       CAST(sum(order_quantity) AS BIGINT) AS order_quantity, CAST(count(*) AS BIGINT) AS line_count
FROM cat_lines WHERE measure_group = 'Internet Sales'
GROUP BY ALL
