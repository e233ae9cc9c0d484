WITH {clean_lines}
SELECT full_date, internet_sales FROM nonempty ORDER BY full_date DESC LIMIT 1
