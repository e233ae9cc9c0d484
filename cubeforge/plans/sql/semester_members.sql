SELECT calendar_year, calendar_semester, CAST(count(*) AS BIGINT) AS day_count,
       CAST(row_number() OVER (ORDER BY calendar_year, calendar_semester) AS BIGINT) AS ordinal
FROM calendar_days GROUP BY calendar_year, calendar_semester
