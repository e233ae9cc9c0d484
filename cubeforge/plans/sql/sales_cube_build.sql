WITH {clean_lines}
SELECT sales_order_number, line_number, measure_group, order_date, order_year, order_semester,
       CAST(year(ship_date) AS INTEGER) AS ship_year, product_key, category, employee_key, order_quantity,
       CASE WHEN measure_group = 'Internet Sales' THEN sales_amount END AS internet_sales,
       CASE WHEN measure_group = 'Reseller Sales' THEN sales_amount END AS reseller_sales
FROM cat_lines
