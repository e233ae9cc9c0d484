WITH {catalog_lines}
SELECT e.session_id, CAST(count(*) AS BIGINT) AS edits,
       CAST(count(*) FILTER (WHERE j.outcome = 'applied') AS BIGINT) AS applied,
       CAST(count(*) FILTER (WHERE j.outcome = 'conflict') AS BIGINT) AS conflicts,
       CAST(count(*) FILTER (WHERE j.outcome = 'missing') AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE j.outcome = 'ambiguous') AS BIGINT) AS ambiguous
FROM catalog_edits e JOIN judged j ON j.edit_id = e.edit_id
GROUP BY e.session_id
