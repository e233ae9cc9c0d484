WITH {catalog_lines}
SELECT w.request_id, r.session_id, r.step_no, w.fs, w.p AS pos,
       p.row_nr, p.obj_name, p.col_name, p.obj_type, p.is_nullable AS is_null
FROM walk w JOIN fetch_requests r ON r.request_id = w.request_id
LEFT JOIN positions p ON w.fs = 0 AND p.pos = w.p
