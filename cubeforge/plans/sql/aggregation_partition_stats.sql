WITH {clean_lines},
cells AS (
  SELECT d.measure_group, d.aggregation_name, l.order_year, l.sales_amount, [
    CASE WHEN list_contains(d.grain, 'calendar_year') THEN year(l.order_date) END,
    CASE WHEN list_contains(d.grain, 'calendar_semester') THEN l.order_semester END,
    CASE WHEN list_contains(d.grain, 'month_number') THEN month(l.order_date) END,
    CASE WHEN list_contains(d.grain, 'ship_year') THEN year(l.ship_date) END,
    CASE WHEN list_contains(d.grain, 'product_key') THEN l.product_key END,
    CASE WHEN list_contains(d.grain, 'employee_key') THEN l.employee_key END
  ] AS numbers, CASE WHEN list_contains(d.grain, 'category') THEN l.category END AS category
  FROM (SELECT DISTINCT measure_group, aggregation_name, grain FROM agg_designs) d
  JOIN cat_lines l ON l.measure_group = d.measure_group
),
sizes AS (
  SELECT measure_group, aggregation_name, order_year, numbers, category, sum(sales_amount) AS s, count(*) AS n
  FROM cells GROUP BY ALL
)
SELECT measure_group, order_year AS partition_year, aggregation_name,
       replace(measure_group, ' ', '_') || '_' || order_year AS partition_name, count(*) AS summary_rows,
       CAST(sum(n) AS BIGINT) AS line_count, CAST(sum(s) AS DECIMAL(28,2)) AS sales_amount
FROM sizes GROUP BY measure_group, order_year, aggregation_name
