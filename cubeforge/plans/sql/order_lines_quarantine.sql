WITH {clean_lines},
bad_keys AS (
  SELECT m.sales_order_number, m.line_number, m.max_ts
  FROM clean_max m
  WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.sales_order_number = m.sales_order_number
                    AND c.line_number = m.line_number)
),
grouped AS (SELECT o.*, count(*) AS n FROM order_lines o GROUP BY ALL)
SELECT g.sales_order_number, g.line_number, g.load_ts, g.channel, g.order_date,
       CASE WHEN g.order_date IS NULL THEN 'no_order_date'
            WHEN lower(trim(g.channel)) NOT IN ('internet', 'reseller') THEN 'bad_channel'
            ELSE 'ambiguous_version' END AS reason,
       CAST(g.n AS BIGINT) AS copies
FROM grouped g JOIN bad_keys b
  ON b.sales_order_number = g.sales_order_number AND b.line_number = g.line_number AND b.max_ts = g.load_ts
