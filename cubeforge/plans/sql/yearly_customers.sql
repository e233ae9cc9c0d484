-- Exact counts: the sketches are exact up to 16,384 customers.
WITH {clean_lines},
bought AS (
  SELECT DISTINCT c.measure_group, c.order_year AS y,
         CASE WHEN c.measure_group = 'Internet Sales' THEN l.customer_key ELSE l.reseller_key END AS k
  FROM clean c JOIN clean_latest l ON l.sales_order_number = c.sales_order_number AND l.line_number = c.line_number
),
selling AS (SELECT DISTINCT measure_group, y FROM bought)
SELECT measure_group, y AS calendar_year,
       (SELECT count(k) FROM bought b WHERE b.measure_group = selling.measure_group AND b.y = selling.y) AS customers,
       (SELECT count(*) FROM bought b JOIN bought p ON p.measure_group = b.measure_group AND p.k = b.k AND p.y = b.y - 1
        WHERE b.measure_group = selling.measure_group AND b.y = selling.y) AS returning_customers,
       (SELECT count(DISTINCT k) FROM bought b WHERE b.measure_group = selling.measure_group AND b.y <= selling.y) AS customers_so_far
FROM selling
