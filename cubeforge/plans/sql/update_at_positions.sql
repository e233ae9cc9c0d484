WITH {catalog_lines}
SELECT pos, row_nr, obj_name, col_name,
       CASE WHEN pos IN (1, 60, 70) THEN data_type || '!' ELSE data_type END AS data_type, obj_type, is_nullable
FROM positions
