WITH {clean_lines}
SELECT category, max(full_date) AS last_date, arg_max(internet_sales, full_date) AS internet_sales
FROM cat_date WHERE internet_sales IS NOT NULL GROUP BY category
