WITH {clean_lines}
SELECT CAST(sum(CASE WHEN measure_group = 'Internet Sales' THEN sales_amount END) AS DECIMAL(28,2)) AS internet_sales,
       CAST(sum(CASE WHEN measure_group = 'Reseller Sales' THEN sales_amount END) AS DECIMAL(28,2)) AS reseller_sales,
       CAST(sum(order_quantity) AS BIGINT) AS order_quantity, CAST(count(*) AS BIGINT) AS line_count
FROM clean
