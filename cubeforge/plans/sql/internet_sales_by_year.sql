WITH {clean_lines}
SELECT calendar_year, internet_sales FROM internet_by_year
