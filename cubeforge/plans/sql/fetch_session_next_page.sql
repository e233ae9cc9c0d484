WITH {catalog_lines},
ends AS (SELECT session_id, p FROM walk QUALIFY k = max(k) OVER (PARTITION BY session_id)),
steps AS (SELECT e.session_id, CAST(s.step AS INTEGER) AS step, e.p + s.step AS target
          FROM ends e, range(1, 51) s(step))
SELECT s.session_id, s.step, p.pos, p.row_nr, p.obj_name, p.col_name, p.obj_type, p.is_nullable AS is_null
FROM steps s JOIN positions p ON p.pos = s.target
