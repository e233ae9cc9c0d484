WITH {clean_lines}, {employee_tree},
pairs AS (SELECT t.k, a.k AS anc FROM tree t JOIN tree a ON list_contains(t.path, a.k)),
sums AS (
  SELECT p.anc AS k, sum(r.sales_amount) AS s, sum(r.order_quantity) AS q, count(*) AS n
  FROM reseller_by_emp r JOIN pairs p ON p.k = r.k GROUP BY p.anc
)
SELECT t.k AS employee_key, t.lvl AS level, CAST(s.s AS DECIMAL(28,2)) AS reseller_sales,
       CAST(s.q AS BIGINT) AS order_quantity, CAST(s.n AS BIGINT) AS line_count
FROM tree t LEFT JOIN sums s ON s.k = t.k
