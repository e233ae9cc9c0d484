WITH {clean_lines},
s AS (
  SELECT order_year,
         sum(CASE WHEN measure_group = 'Internet Sales' THEN sales_amount END) AS i,
         sum(CASE WHEN measure_group = 'Reseller Sales' THEN sales_amount END) AS r
  FROM clean GROUP BY order_year
)
SELECT y.calendar_year, CASE WHEN y.calendar_year > 2021 THEN 'Internet' ELSE 'Reseller' END AS channel,
       CAST(CASE WHEN y.calendar_year > 2021 THEN s.i ELSE s.r END AS DECIMAL(28,2)) AS sales
FROM years y LEFT JOIN s ON s.order_year = y.calendar_year
