WITH {clean_lines}, {employee_tree}
SELECT c.order_year AS calendar_year, CAST(month(c.order_date) AS INTEGER) AS month_number,
       CAST(sum(c.sales_amount) AS DECIMAL(28,2)) AS reseller_sales, count(*) AS line_count
FROM clean c JOIN tree t ON t.k = c.employee_key
WHERE c.measure_group = 'Reseller Sales' AND list_contains(t.path, 5)
GROUP BY ALL
