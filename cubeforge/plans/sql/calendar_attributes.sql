SELECT date_key, full_date,
       CAST(year(full_date) AS INTEGER) AS calendar_year,
       CAST(CASE WHEN month(full_date) <= 6 THEN 1 ELSE 2 END AS INTEGER) AS calendar_semester,
       CAST(quarter(full_date) AS INTEGER) AS calendar_quarter,
       CAST(isodow(full_date) AS INTEGER) AS day_of_week,
       (date_key = CAST(strftime(full_date, '%Y%m%d') AS INTEGER)
        AND calendar_year = year(full_date)
        AND calendar_semester = CASE WHEN month(full_date) <= 6 THEN 1 ELSE 2 END
        AND calendar_quarter = quarter(full_date)
        AND day_of_week = isodow(full_date)) AS consistent
FROM calendar_days
