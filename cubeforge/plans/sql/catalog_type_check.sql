SELECT row_nr, 'row_nr' AS column_name, 'int' AS declared_type, CAST(row_nr AS VARCHAR) AS value
FROM catalog_columns WHERE row_nr NOT BETWEEN -2147483648 AND 2147483647
UNION ALL SELECT row_nr, 'obj_name', 'sysname', obj_name FROM catalog_columns WHERE length(obj_name) > 128
UNION ALL SELECT row_nr, 'col_name', 'sysname', col_name FROM catalog_columns WHERE length(col_name) > 128
UNION ALL SELECT row_nr, 'data_type', 'sysname', data_type FROM catalog_columns WHERE length(data_type) > 128
UNION ALL SELECT row_nr, 'obj_type', 'varchar(2)', obj_type FROM catalog_columns WHERE length(obj_type) > 2
