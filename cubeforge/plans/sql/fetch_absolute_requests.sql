WITH {catalog_lines},
asked AS (
  SELECT request_id,
         CASE WHEN cnt > 0 THEN cnt WHEN cnt < 0 THEN total.n + 1 + cnt END AS target
  FROM fetch_requests, total WHERE lower(trim(fetch_kind)) = 'absolute'
)
SELECT a.request_id, CAST(CASE WHEN p.pos IS NULL THEN -1 ELSE 0 END AS INTEGER) AS fs, p.pos,
       p.row_nr, p.obj_name, p.col_name, p.obj_type, p.is_nullable AS is_null
FROM asked a LEFT JOIN positions p ON p.pos = a.target
