WITH {clean_lines}
SELECT 2024 AS calendar_year, 1 AS calendar_semester,
       CAST(sum(sales_amount) AS DECIMAL(28,2)) AS internet_sales
FROM clean
WHERE measure_group = 'Internet Sales' AND order_date >= DATE '2024-01-01' AND order_date < DATE '2024-07-01'
