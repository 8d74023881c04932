-- One row per (username, dataset_name, import_time) with the latest update time and the rows folded.
SELECT username, dataset_name, import_time, max(last_updated_time) AS last_updated_time, count(*)::BIGINT AS n_rows
FROM import_user GROUP BY username, dataset_name, import_time
