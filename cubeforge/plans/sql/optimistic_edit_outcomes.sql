WITH {catalog_lines}
SELECT edit_id, row_nr, outcome, before, after FROM judged WHERE k > 0
