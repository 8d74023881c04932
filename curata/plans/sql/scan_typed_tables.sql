-- Rows and declared top-level columns of each dataset table.
SELECT 'licenses' AS table_name, count(*)::BIGINT AS n_rows, 4 AS n_columns FROM licenses
UNION ALL SELECT 'dataset_info', count(*), 14 FROM dataset_info
UNION ALL SELECT 'sensors', count(*), 5 FROM sensors
UNION ALL SELECT 'categories', count(*), 4 FROM categories
UNION ALL SELECT 'assets', count(*), 14 FROM assets
UNION ALL SELECT 'annotations', count(*), 7 FROM annotations
UNION ALL SELECT 'annotate_user', count(*), 4 FROM annotate_user
UNION ALL SELECT 'import_user', count(*), 4 FROM import_user
