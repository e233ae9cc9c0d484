WITH {clean_lines},
listed AS (SELECT * FROM (VALUES (1, 2023), (2, 2024), (3, 2026)) t(list_position, calendar_year))
SELECT CAST(l.list_position AS INTEGER) AS list_position, CAST(l.calendar_year AS INTEGER) AS calendar_year,
       b.internet_sales
FROM listed l LEFT JOIN internet_by_year b ON b.calendar_year = l.calendar_year
