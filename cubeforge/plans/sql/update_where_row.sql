SELECT row_nr, obj_name, col_name, CASE WHEN row_nr = 1 THEN data_type || '?' ELSE data_type END AS data_type,
       obj_type, is_nullable
FROM catalog_columns
