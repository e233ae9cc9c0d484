WITH {clean_lines}, {employee_tree}
SELECT t.k AS employee_key, t.path[1] AS root_key, trim(e.full_name) AS full_name,
       (SELECT count(*) FROM tree d WHERE len(d.path) >= 2 AND d.path[2] = t.k) AS subtree_size
FROM tree t JOIN employees e ON e.employee_key = t.k
WHERE t.lvl = 2
