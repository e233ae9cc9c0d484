WITH {clean_lines}
SELECT calendar_year, internet_sales,
       lag(internet_sales) OVER (ORDER BY calendar_year) AS previous_sales
FROM internet_by_year
