WITH {clean_lines}, {employee_tree},
sums AS (
  SELECT t.path[2] AS k, sum(r.sales_amount) AS s, sum(r.order_quantity) AS q, count(*) AS n
  FROM reseller_by_emp r JOIN tree t ON t.k = r.k
  WHERE t.lvl >= 2 GROUP BY t.path[2]
)
SELECT m.k AS employee_key, CAST(s.s AS DECIMAL(28,2)) AS reseller_sales,
       CAST(s.q AS BIGINT) AS order_quantity, CAST(s.n AS BIGINT) AS line_count
FROM (SELECT k FROM tree WHERE lvl = 2) m LEFT JOIN sums s ON s.k = m.k
