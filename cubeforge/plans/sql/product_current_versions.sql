WITH ranked AS (
  SELECT *, count(*) OVER (PARTITION BY product_code) AS versions,
         count(*) FILTER (WHERE valid_to IS NULL) OVER (PARTITION BY product_code) AS open_versions,
         row_number() OVER (PARTITION BY product_code ORDER BY valid_from DESC, product_key DESC) AS by_time,
         row_number() OVER (PARTITION BY product_code ORDER BY (valid_to IS NULL) DESC, valid_from DESC,
                            product_key DESC) AS by_open
  FROM products
)
SELECT product_code, product_key, product_name, subcategory, lower(trim(category)) AS category, list_price,
       CAST(versions AS BIGINT) AS versions
FROM ranked
WHERE (open_versions = 1 AND by_open = 1) OR (open_versions <> 1 AND by_time = 1)
