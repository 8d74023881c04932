-- Per candidate key: any value (NULL included) in two or more rows, and how many such values.
SELECT 'licenses' AS table_name, 'license_id' AS column_name, count(*) > 0 AS has_duplicates, count(*)::BIGINT AS n_duplicate_values
FROM (SELECT license_id FROM licenses GROUP BY license_id HAVING count(*) > 1)
UNION ALL
SELECT 'dataset_info' AS table_name, 'dataset_id' AS column_name, count(*) > 0 AS has_duplicates, count(*)::BIGINT AS n_duplicate_values
FROM (SELECT dataset_id FROM dataset_info GROUP BY dataset_id HAVING count(*) > 1)
UNION ALL
SELECT 'dataset_info' AS table_name, 'data_name' AS column_name, count(*) > 0 AS has_duplicates, count(*)::BIGINT AS n_duplicate_values
FROM (SELECT data_name FROM dataset_info GROUP BY data_name HAVING count(*) > 1)
UNION ALL
SELECT 'sensors' AS table_name, 'sensor_id' AS column_name, count(*) > 0 AS has_duplicates, count(*)::BIGINT AS n_duplicate_values
FROM (SELECT sensor_id FROM sensors GROUP BY sensor_id HAVING count(*) > 1)
UNION ALL
SELECT 'categories' AS table_name, 'category_id' AS column_name, count(*) > 0 AS has_duplicates, count(*)::BIGINT AS n_duplicate_values
FROM (SELECT category_id FROM categories GROUP BY category_id HAVING count(*) > 1)
UNION ALL
SELECT 'assets' AS table_name, 'asset_id' AS column_name, count(*) > 0 AS has_duplicates, count(*)::BIGINT AS n_duplicate_values
FROM (SELECT asset_id FROM assets GROUP BY asset_id HAVING count(*) > 1)
UNION ALL
SELECT 'assets' AS table_name, 'uri' AS column_name, count(*) > 0 AS has_duplicates, count(*)::BIGINT AS n_duplicate_values
FROM (SELECT uri FROM assets GROUP BY uri HAVING count(*) > 1)
UNION ALL
SELECT 'annotations' AS table_name, 'annotation_id' AS column_name, count(*) > 0 AS has_duplicates, count(*)::BIGINT AS n_duplicate_values
FROM (SELECT annotation_id FROM annotations GROUP BY annotation_id HAVING count(*) > 1)
UNION ALL
SELECT 'annotate_user' AS table_name, 'user_id' AS column_name, count(*) > 0 AS has_duplicates, count(*)::BIGINT AS n_duplicate_values
FROM (SELECT user_id FROM annotate_user GROUP BY user_id HAVING count(*) > 1)
UNION ALL
SELECT 'media_objects' AS table_name, 'uri' AS column_name, count(*) > 0 AS has_duplicates, count(*)::BIGINT AS n_duplicate_values
FROM (SELECT uri FROM media_objects GROUP BY uri HAVING count(*) > 1)
