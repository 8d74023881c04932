-- Rows per table and partition value of the typed dataset tables.
SELECT 'licenses' AS table_name, NULL::VARCHAR AS partition_value, count(*)::BIGINT AS n_rows FROM licenses
UNION ALL SELECT 'dataset_info', data_name, count(*) FROM dataset_info GROUP BY data_name
UNION ALL SELECT 'sensors', NULL, count(*) FROM sensors
UNION ALL SELECT 'categories', domain, count(*) FROM categories GROUP BY domain
UNION ALL SELECT 'assets', data_name, count(*) FROM assets GROUP BY data_name
UNION ALL SELECT 'annotations', annotation_type, count(*) FROM annotations GROUP BY annotation_type
UNION ALL SELECT 'annotate_user', NULL, count(*) FROM annotate_user
UNION ALL SELECT 'import_user', NULL, count(*) FROM import_user
