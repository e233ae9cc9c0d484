WITH {clean_lines}
SELECT * FROM clean
