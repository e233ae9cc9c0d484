WITH {clean_lines},
sem AS (
  SELECT calendar_year, calendar_semester,
         CAST(row_number() OVER (ORDER BY calendar_year, calendar_semester) AS BIGINT) AS ordinal
  FROM (SELECT DISTINCT calendar_year, calendar_semester FROM calendar_days)
),
vals AS (
  SELECT c.measure_group, c.order_year, 'order_semester' AS attribute, s.ordinal
  FROM clean c JOIN sem s ON s.calendar_year = year(c.order_date)
   AND s.calendar_semester = CASE WHEN month(c.order_date) <= 6 THEN 1 ELSE 2 END
  UNION ALL
  SELECT c.measure_group, c.order_year, 'ship_semester', s.ordinal
  FROM clean c JOIN calendar_days d ON d.full_date = c.ship_date
  JOIN sem s ON s.calendar_year = year(c.ship_date)
   AND s.calendar_semester = CASE WHEN month(c.ship_date) <= 6 THEN 1 ELSE 2 END
),
ranges AS (
  SELECT measure_group, order_year, attribute, min(ordinal) AS lo, max(ordinal) AS hi
  FROM vals GROUP BY ALL
)
SELECT a.measure_group, a.order_year, a.attribute, a.lo, a.hi,
       EXISTS (SELECT 1 FROM ranges b WHERE b.measure_group = a.measure_group AND b.attribute = a.attribute
               AND b.order_year <> a.order_year AND b.lo <= a.hi AND b.hi >= a.lo) AS overlaps
FROM ranges a
