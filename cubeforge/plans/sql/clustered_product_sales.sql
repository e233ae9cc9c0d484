WITH {clean_lines}
SELECT measure_group, order_date, CAST(sum(sales_amount) AS DECIMAL(28,2)) AS sales_amount,
       CAST(count(*) AS BIGINT) AS line_count
FROM clean
WHERE product_key = 1 AND order_date >= DATE '2024-01-01' AND order_date < DATE '2024-07-01'
GROUP BY ALL
