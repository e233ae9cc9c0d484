-- Employees reached from a root (NULL parent or itself), with level and the
-- path of keys from the root down.
emp AS (SELECT employee_key AS k, parent_employee_key AS p FROM employees),
tree AS (
  WITH RECURSIVE t(k, lvl, path) AS (
    SELECT k, 1, [k] FROM emp WHERE p IS NULL OR p = k
    UNION ALL
    SELECT e.k, t.lvl + 1, list_append(t.path, e.k)
    FROM t JOIN emp e ON e.p = t.k AND e.p <> e.k
  )
  SELECT k, CAST(lvl AS INTEGER) AS lvl, path FROM t
),
reseller_by_emp AS (
  SELECT employee_key AS k, year(order_date) AS y, sales_amount, order_quantity
  FROM clean WHERE measure_group = 'Reseller Sales'
)
