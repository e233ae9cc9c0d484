WITH {clean_lines}, {employee_tree}
SELECT k AS employee_key, path[i] AS ancestor_key, CAST(lvl - i AS INTEGER) AS distance, lvl AS level
FROM (SELECT k, lvl, path, unnest(generate_series(1, len(path))) AS i FROM tree)
