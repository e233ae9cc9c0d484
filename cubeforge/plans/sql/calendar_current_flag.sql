WITH {clean_lines}
SELECT date_key, full_date,
       CAST(CASE WHEN full_date = (SELECT max(full_date) FROM nonempty) THEN 1 ELSE 0 END AS INTEGER) AS is_current,
       is_current AS source_is_current
FROM calendar_days
