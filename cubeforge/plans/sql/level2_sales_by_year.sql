WITH {clean_lines}, {employee_tree},
sums AS (
  SELECT t.path[2] AS k, r.y, sum(r.sales_amount) AS s
  FROM reseller_by_emp r JOIN tree t ON t.k = r.k
  WHERE t.lvl >= 2 GROUP BY t.path[2], r.y
)
SELECT m.k AS employee_key, y.calendar_year, CAST(s.s AS DECIMAL(28,2)) AS reseller_sales
FROM (SELECT k FROM tree WHERE lvl = 2) m CROSS JOIN years y
LEFT JOIN sums s ON s.k = m.k AND s.y = y.calendar_year
