WITH {clean_lines},
sem AS (SELECT DISTINCT calendar_year, calendar_semester FROM calendar_days),
s AS (SELECT order_year, order_semester, sum(sales_amount) AS v FROM clean
      WHERE measure_group = 'Internet Sales' GROUP BY order_year, order_semester),
cells AS (
  SELECT sem.calendar_year, sem.calendar_semester, CAST(s.v AS DECIMAL(28,2)) AS internet_sales
  FROM sem LEFT JOIN s ON s.order_year = sem.calendar_year AND s.order_semester = sem.calendar_semester
)
SELECT calendar_year, calendar_semester, internet_sales,
       lag(internet_sales) OVER (ORDER BY calendar_year, calendar_semester) AS previous_sales
FROM cells
