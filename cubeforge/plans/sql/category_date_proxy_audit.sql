WITH {clean_lines}
SELECT category, full_date, internet_sales, reseller_sales,
       CASE WHEN internet_sales IS NOT NULL THEN 'lost' ELSE 'wrongly_kept' END AS finding
FROM cat_date WHERE (internet_sales IS NULL) <> (reseller_sales IS NULL)
