WITH {clean_lines},
daily AS (SELECT order_date, sum(sales_amount) AS v FROM clean
          WHERE measure_group = 'Internet Sales' GROUP BY order_date),
cur AS (SELECT max(full_date) AS d FROM nonempty),
src AS (SELECT min(full_date) AS d FROM calendar_days WHERE is_current = 1)
SELECT cur.d AS current_date, CAST(a.v AS DECIMAL(28,2)) AS internet_sales,
       src.d AS source_current_date, CAST(b.v AS DECIMAL(28,2)) AS source_internet_sales
FROM cur, src
LEFT JOIN daily a ON a.order_date = cur.d
LEFT JOIN daily b ON b.order_date = src.d
