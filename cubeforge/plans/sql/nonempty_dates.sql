WITH {clean_lines}
SELECT full_date, internet_sales FROM nonempty
