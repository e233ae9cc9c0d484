WITH {clean_lines}, {employee_tree},
placed AS (SELECT k, lvl, path, row_number() OVER (ORDER BY path) AS place FROM tree)
SELECT p.k AS employee_key, p.lvl AS level, p.place,
       p.place + (SELECT count(*) FROM tree t WHERE list_contains(t.path, p.k)) - 1 AS last_place
FROM placed p
