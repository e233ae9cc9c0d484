WITH {clean_lines},
p AS (
  SELECT order_year,
    sum(CASE WHEN ship_year = 2019 THEN sales_amount END) AS s19,
    sum(CASE WHEN ship_year = 2020 THEN sales_amount END) AS s20,
    sum(CASE WHEN ship_year = 2021 THEN sales_amount END) AS s21,
    sum(CASE WHEN ship_year = 2022 THEN sales_amount END) AS s22,
    sum(CASE WHEN ship_year = 2023 THEN sales_amount END) AS s23,
    sum(CASE WHEN ship_year = 2024 THEN sales_amount END) AS s24,
    sum(CASE WHEN ship_year = 2025 THEN sales_amount END) AS s25,
    sum(CASE WHEN ship_year = 2026 THEN sales_amount END) AS s26
  FROM internet_lines GROUP BY order_year
)
SELECT y.calendar_year AS order_year,
  CAST(s19 AS DECIMAL(28,2)) AS ship_2019, CAST(s20 AS DECIMAL(28,2)) AS ship_2020,
  CAST(s21 AS DECIMAL(28,2)) AS ship_2021, CAST(s22 AS DECIMAL(28,2)) AS ship_2022,
  CAST(s23 AS DECIMAL(28,2)) AS ship_2023, CAST(s24 AS DECIMAL(28,2)) AS ship_2024,
  CAST(s25 AS DECIMAL(28,2)) AS ship_2025, CAST(s26 AS DECIMAL(28,2)) AS ship_2026
FROM years y LEFT JOIN p ON p.order_year = y.calendar_year
