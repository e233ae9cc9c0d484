WITH {clean_lines}
SELECT measure_group, order_year AS partition_year,
       replace(measure_group, ' ', '_') || '_' || CAST(order_year AS VARCHAR) AS partition_name,
       CAST(count(*) AS BIGINT) AS line_count, CAST(count(DISTINCT sales_order_number) AS BIGINT) AS order_count,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date, max(load_ts) AS last_load_ts
FROM clean
WHERE measure_group = 'Reseller Sales' AND order_year = 2023
GROUP BY measure_group, order_year
