SELECT row_nr, obj_name, col_name, obj_type, is_nullable AS is_null FROM catalog_columns WHERE row_nr = 1
