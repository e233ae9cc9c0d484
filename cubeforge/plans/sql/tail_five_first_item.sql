WITH {clean_lines},
last_five AS (SELECT * FROM nonempty ORDER BY full_date DESC LIMIT 5)
SELECT full_date, internet_sales FROM last_five ORDER BY full_date LIMIT 1
