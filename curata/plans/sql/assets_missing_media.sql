-- Distinct asset rows whose uri is NULL or names no stored object.
SELECT DISTINCT asset_id, uri, data_name FROM assets
WHERE uri IS NULL OR uri NOT IN (SELECT uri FROM media_objects)
