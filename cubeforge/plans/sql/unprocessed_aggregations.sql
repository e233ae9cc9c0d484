WITH {clean_lines}, {audit_builds}
SELECT measure_group, partition_year, aggregation_name, last_built_at, last_load_ts, status FROM audit
