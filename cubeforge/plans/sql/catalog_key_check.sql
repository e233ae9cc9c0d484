SELECT row_nr, CAST(count(*) AS BIGINT) AS occurrences FROM catalog_columns
GROUP BY row_nr HAVING count(*) > 1 OR row_nr IS NULL
