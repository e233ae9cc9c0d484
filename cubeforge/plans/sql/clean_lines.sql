-- Clean sales lines: per (sales_order_number, line_number) the single distinct
-- raw row at the latest load_ts, if it has an order date and a known channel.
clean_distinct AS (SELECT DISTINCT * FROM order_lines),
clean_max AS (
  SELECT sales_order_number, line_number, max(load_ts) AS max_ts
  FROM order_lines GROUP BY sales_order_number, line_number
),
clean_latest AS (
  SELECT d.*, count(*) OVER (PARTITION BY d.sales_order_number, d.line_number) AS n_latest
  FROM clean_distinct d JOIN clean_max m
    ON d.sales_order_number = m.sales_order_number AND d.line_number = m.line_number
   AND d.load_ts = m.max_ts
),
clean AS (
  SELECT sales_order_number, line_number,
         CASE lower(trim(channel)) WHEN 'internet' THEN 'Internet Sales' ELSE 'Reseller Sales' END AS measure_group,
         order_date, ship_date,
         CAST(year(order_date) AS INTEGER) AS order_year,
         CAST(CASE WHEN month(order_date) <= 6 THEN 1 ELSE 2 END AS INTEGER) AS order_semester,
         product_key, employee_key, order_quantity, sales_amount, load_ts
  FROM clean_latest
  WHERE n_latest = 1 AND order_date IS NOT NULL AND lower(trim(channel)) IN ('internet', 'reseller')
),
cat_lines AS (
  SELECT c.*, lower(trim(p.category)) AS category
  FROM clean c LEFT JOIN products p ON p.product_key = c.product_key
),
cat_members AS (
  SELECT DISTINCT lower(trim(category)) AS category FROM products WHERE category IS NOT NULL
  UNION
  SELECT DISTINCT category FROM cat_lines WHERE category IS NULL
),
internet_by_year AS (
  SELECT y.calendar_year, CAST(s.v AS DECIMAL(28,2)) AS internet_sales
  FROM (SELECT DISTINCT calendar_year FROM calendar_days) y
  LEFT JOIN (SELECT order_year, sum(sales_amount) AS v FROM clean
             WHERE measure_group = 'Internet Sales' GROUP BY order_year) s
    ON s.order_year = y.calendar_year
),
nonempty AS (
  SELECT d.order_date AS full_date, CAST(d.v AS DECIMAL(28,2)) AS internet_sales
  FROM (SELECT order_date, sum(sales_amount) AS v FROM clean
        WHERE measure_group = 'Internet Sales' GROUP BY order_date) d
  WHERE d.v IS NOT NULL AND d.order_date IN (SELECT full_date FROM calendar_days)
),
cat_date AS (
  SELECT l.category, l.order_date AS full_date,
         CAST(sum(CASE WHEN measure_group = 'Internet Sales' THEN sales_amount END) AS DECIMAL(28,2)) AS internet_sales,
         CAST(sum(CASE WHEN measure_group = 'Reseller Sales' THEN sales_amount END) AS DECIMAL(28,2)) AS reseller_sales
  FROM cat_lines l WHERE l.order_date IN (SELECT full_date FROM calendar_days)
  GROUP BY l.category, l.order_date
),
internet_lines AS (
  SELECT order_year, CAST(year(ship_date) AS INTEGER) AS ship_year, sales_amount
  FROM clean WHERE measure_group = 'Internet Sales'
),
years AS (SELECT DISTINCT calendar_year FROM calendar_days)
