WITH {clean_lines}, {employee_tree},
visible AS (
  SELECT DISTINCT lower(trim(g.role_name)) AS role_name, t.k, t.path[2] AS top
  FROM tree t JOIN employee_grants g ON list_contains(t.path, g.employee_key)
  WHERE t.lvl >= 2 AND g.role_name IS NOT NULL
),
sums AS (
  SELECT k, sum(sales_amount) AS s, sum(order_quantity) AS q, count(*) AS n FROM reseller_by_emp GROUP BY k
)
SELECT role_name, top AS employee_key, count(*) AS visible_employees, CAST(sum(s) AS DECIMAL(28,2)) AS reseller_sales,
       CAST(sum(q) AS BIGINT) AS order_quantity, CAST(sum(n) AS BIGINT) AS line_count
FROM visible v LEFT JOIN sums ON sums.k = v.k GROUP BY role_name, top
