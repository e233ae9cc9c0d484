SELECT column_name, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'row_nr' AS column_name, count(*) FILTER (WHERE row_nr IS NULL) AS violations FROM catalog_columns
  UNION ALL SELECT 'obj_name', count(*) FILTER (WHERE obj_name IS NULL) FROM catalog_columns
  UNION ALL SELECT 'col_name', count(*) FILTER (WHERE col_name IS NULL) FROM catalog_columns
  UNION ALL SELECT 'data_type', count(*) FILTER (WHERE data_type IS NULL) FROM catalog_columns
  UNION ALL SELECT 'obj_type', count(*) FILTER (WHERE obj_type IS NULL) FROM catalog_columns
  UNION ALL SELECT 'is_nullable', count(*) FILTER (WHERE is_nullable IS NULL) FROM catalog_columns
)
