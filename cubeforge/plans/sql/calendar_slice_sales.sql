WITH {clean_lines}
SELECT measure_group, CAST(month(order_date) AS INTEGER) AS month_number,
       CAST(sum(sales_amount) AS DECIMAL(28,2)) AS sales_amount, CAST(count(*) AS BIGINT) AS line_count
FROM clean
WHERE order_date >= DATE '2024-10-01' AND order_date < DATE '2025-01-01' AND isodow(order_date) >= 6
GROUP BY ALL
