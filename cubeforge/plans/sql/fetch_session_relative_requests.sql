WITH {catalog_lines},
anchored AS (SELECT *, lag(p, 1, 0) OVER (PARTITION BY session_id ORDER BY k) AS anchor FROM walk)
SELECT w.request_id, r.session_id, w.anchor, r.cnt, w.fs, w.p AS pos,
       p.row_nr, p.obj_name, p.col_name, p.obj_type, p.is_nullable AS is_null
FROM anchored w JOIN fetch_requests r ON r.request_id = w.request_id
LEFT JOIN positions p ON w.fs = 0 AND p.pos = w.p
WHERE lower(trim(r.fetch_kind)) = 'relative'
