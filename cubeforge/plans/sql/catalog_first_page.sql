WITH {catalog_lines}
SELECT pos, row_nr, obj_name, col_name, data_type, obj_type, is_nullable FROM positions WHERE pos <= 100
