WITH {clean_lines}
SELECT category, full_date, internet_sales, reseller_sales FROM cat_date WHERE reseller_sales IS NOT NULL
