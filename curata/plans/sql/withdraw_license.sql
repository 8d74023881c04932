-- What goes with license 8, per table and key.
WITH names AS (SELECT DISTINCT data_name FROM dataset_info WHERE license_id = 8 AND data_name IS NOT NULL),
d AS (SELECT *, coalesce(license_id = 8, false) OR coalesce(data_name IN (FROM names), false) AS gone FROM dataset_info),
a AS (SELECT *, coalesce(data_name IN (FROM names), false) AS gone FROM assets),
lost AS (SELECT asset_id FROM a WHERE gone AND asset_id IS NOT NULL EXCEPT SELECT asset_id FROM a WHERE NOT gone),
n AS (SELECT *, coalesce(asset_id IN (FROM lost), false) AS gone FROM annotations),
named AS (SELECT uri, gone FROM a UNION ALL SELECT geometry.file_ref.uri, gone FROM n),
unused AS (SELECT uri FROM named WHERE gone AND uri IS NOT NULL EXCEPT SELECT uri FROM named WHERE NOT gone)
SELECT 'dataset_info' AS table_name, dataset_id::VARCHAR AS key_value, count(*) AS n_rows FROM d WHERE gone GROUP BY ALL
UNION ALL SELECT 'assets', asset_id::VARCHAR, count(*) FROM a WHERE gone GROUP BY ALL
UNION ALL SELECT 'annotations', annotation_id, count(*) FROM n WHERE gone GROUP BY ALL
UNION ALL SELECT 'media_objects', uri, count(*) FROM media_objects WHERE uri IN (FROM unused) GROUP BY ALL
