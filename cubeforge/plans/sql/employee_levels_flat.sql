WITH {clean_lines}, {employee_tree}
SELECT k AS employee_key, lvl AS level, path[1] AS level_01, path[2] AS level_02, path[3] AS level_03, path[4] AS level_04, path[5] AS level_05, path[6] AS level_06, path[7] AS level_07, path[8] AS level_08, path[9] AS level_09, path[10] AS level_10, path[11] AS level_11, path[12] AS level_12, path[13] AS level_13, path[14] AS level_14, path[15] AS level_15, path[16] AS level_16
FROM tree
