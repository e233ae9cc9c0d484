WITH {clean_lines}, {audit_builds}
SELECT a.measure_group, a.partition_year, a.aggregation_name, CAST(count(*) AS BIGINT) AS late_lines,
       CAST(sum(c.sales_amount) AS DECIMAL(28,2)) AS late_sales
FROM audit a JOIN clean c ON c.measure_group = a.measure_group AND c.order_year = a.partition_year
 AND c.load_ts > a.last_built_at
GROUP BY ALL
