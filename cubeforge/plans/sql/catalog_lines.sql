-- Catalog rows numbered 1..n in key order, the row count, and requests in
-- session order.
positions AS (
  SELECT CAST(row_number() OVER (ORDER BY row_nr ASC NULLS LAST, obj_name ASC NULLS FIRST,
           col_name ASC NULLS FIRST, data_type ASC NULLS FIRST, obj_type ASC NULLS FIRST,
           is_nullable ASC NULLS FIRST) AS BIGINT) AS pos, *
  FROM catalog_columns
),
total AS (SELECT count(*) AS n FROM catalog_columns),
req AS (
  SELECT *, lower(trim(fetch_kind)) AS kind,
         row_number() OVER (PARTITION BY session_id ORDER BY step_no, request_id) AS k
  FROM fetch_requests
),
walk AS (
  WITH RECURSIVE w(session_id, k, p, fs, request_id) AS (
    SELECT DISTINCT session_id, CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(NULL AS INTEGER), CAST(NULL AS BIGINT)
    FROM req
    UNION ALL
    SELECT s.session_id, s.k,
           CASE WHEN s.t IS NULL THEN s.p WHEN s.t BETWEEN 1 AND s.n THEN s.t WHEN s.t < 1 THEN 0 ELSE s.n + 1 END,
           CAST(CASE WHEN s.t BETWEEN 1 AND s.n THEN 0 ELSE -1 END AS INTEGER),
           s.request_id
    FROM (
      SELECT w.session_id, r.k, w.p, r.request_id, total.n,
             CASE r.kind WHEN 'next' THEN w.p + 1 WHEN 'prior' THEN w.p - 1 WHEN 'first' THEN 1
                         WHEN 'last' THEN total.n WHEN 'relative' THEN w.p + r.cnt
                         WHEN 'absolute' THEN CASE WHEN r.cnt > 0 THEN r.cnt WHEN r.cnt < 0 THEN total.n + 1 + r.cnt
                                                   WHEN r.cnt = 0 THEN 0 END END AS t
      FROM w JOIN req r ON r.session_id = w.session_id AND r.k = w.k + 1, total
    ) s
  )
  SELECT * FROM w WHERE k > 0
),
edits_ordered AS (
  SELECT *, lower(trim(edit_kind)) AS kind,
         row_number() OVER (PARTITION BY row_nr ORDER BY committed_at, edit_id) AS k
  FROM catalog_edits
),
start_state AS (
  SELECT row_nr, count(*) AS c, max(data_type) AS v
  FROM catalog_columns WHERE row_nr IS NOT NULL GROUP BY row_nr
),
judged AS (
  WITH RECURSIVE j(row_nr, k, c, v, edit_id, outcome, before, after) AS (
    SELECT e.row_nr, CAST(0 AS BIGINT), coalesce(s.c, 0), s.v, CAST(NULL AS BIGINT),
           CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
    FROM (SELECT DISTINCT row_nr FROM edits_ordered) e LEFT JOIN start_state s ON s.row_nr = e.row_nr
    UNION ALL
    SELECT j.row_nr, x.k,
           CASE WHEN j.c = 1 AND j.v IS NOT DISTINCT FROM x.read_data_type AND x.kind = 'delete' THEN 0 ELSE j.c END,
           CASE WHEN j.c = 1 AND j.v IS NOT DISTINCT FROM x.read_data_type AND x.kind = 'update' THEN x.new_data_type
                WHEN j.c = 1 AND j.v IS NOT DISTINCT FROM x.read_data_type AND x.kind = 'delete' THEN NULL
                ELSE j.v END,
           x.edit_id,
           CASE WHEN j.c = 0 THEN 'missing' WHEN j.c > 1 THEN 'ambiguous'
                WHEN j.v IS DISTINCT FROM x.read_data_type THEN 'conflict' ELSE 'applied' END,
           CASE WHEN j.c = 1 THEN j.v END,
           CASE WHEN j.c <> 1 THEN NULL
                WHEN j.v IS DISTINCT FROM x.read_data_type THEN j.v
                WHEN x.kind = 'update' THEN x.new_data_type END
    FROM j JOIN edits_ordered x ON x.row_nr = j.row_nr AND x.k = j.k + 1
  )
  SELECT * FROM j
)
