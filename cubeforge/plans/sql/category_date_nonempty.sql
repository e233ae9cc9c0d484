WITH {clean_lines}
SELECT category, full_date, 'Internet' AS channel, internet_sales AS sales
FROM cat_date WHERE internet_sales IS NOT NULL
