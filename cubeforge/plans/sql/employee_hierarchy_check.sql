WITH {clean_lines}, {employee_tree},
unreached AS (SELECT k FROM emp WHERE k NOT IN (SELECT k FROM tree)),
chase AS (
  WITH RECURSIVE c(start, cur, visited, status, missing) AS (
    SELECT k, k, [k], CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT) FROM unreached
    UNION ALL
    SELECT c.start, e.p, list_append(c.visited, e.p),
           CASE WHEN x.k IS NULL THEN 'orphan' WHEN list_contains(c.visited, e.p) THEN 'cycle' END,
           CASE WHEN x.k IS NULL THEN e.p END
    FROM c JOIN emp e ON e.k = c.cur LEFT JOIN emp x ON x.k = e.p
    WHERE c.status IS NULL
  )
  SELECT start, status, missing FROM c WHERE status IS NOT NULL
)
SELECT start AS employee_key, status AS reason, missing AS missing_key FROM chase
