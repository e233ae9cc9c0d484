WITH {catalog_lines},
final_state AS (SELECT row_nr, c, v FROM judged QUALIFY k = max(k) OVER (PARTITION BY row_nr))
SELECT t.row_nr, t.obj_name, t.col_name,
       CASE WHEN s.c = 1 AND f.row_nr IS NOT NULL THEN f.v ELSE t.data_type END AS data_type,
       t.obj_type, t.is_nullable
FROM catalog_columns t
LEFT JOIN start_state s ON s.row_nr = t.row_nr
LEFT JOIN final_state f ON f.row_nr = t.row_nr
WHERE NOT (coalesce(s.c, 0) = 1 AND coalesce(f.c, 1) = 0)
