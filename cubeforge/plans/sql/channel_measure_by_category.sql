WITH {clean_lines},
cells AS (SELECT category, sum(CASE WHEN measure_group = 'Internet Sales' THEN sales_amount END) AS i
          FROM cat_lines GROUP BY category)
SELECT category, 'Internet' AS channel, CAST(i AS DECIMAL(28,2)) AS sales FROM cells WHERE i IS NOT NULL
