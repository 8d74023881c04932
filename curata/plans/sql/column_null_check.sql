-- Whether any row holds a NULL in each checked column or nested path.
SELECT 'annotations' AS table_name, 'annotation_id' AS column_path, coalesce(bool_or(annotation_id IS NULL), false) AS has_null FROM annotations
UNION ALL SELECT 'annotations', 'asset_id', coalesce(bool_or(asset_id IS NULL), false) FROM annotations
UNION ALL SELECT 'annotations', 'geometry', coalesce(bool_or(geometry IS NULL), false) FROM annotations
UNION ALL SELECT 'annotations', 'geometry.bbox2d.coord_sys', coalesce(bool_or(geometry.bbox2d.coord_sys IS NULL), false) FROM annotations
UNION ALL SELECT 'assets', 'asset_id', coalesce(bool_or(asset_id IS NULL), false) FROM assets
UNION ALL SELECT 'assets', 'uri', coalesce(bool_or(uri IS NULL), false) FROM assets
UNION ALL SELECT 'assets', 'sensor_id', coalesce(bool_or(sensor_id IS NULL), false) FROM assets
UNION ALL SELECT 'categories', 'name', coalesce(bool_or(name IS NULL), false) FROM categories
UNION ALL SELECT 'sensors', 'intrinsics', coalesce(bool_or(intrinsics IS NULL), false) FROM sensors
UNION ALL SELECT 'media_objects', 'content', coalesce(bool_or(content IS NULL), false) FROM media_objects
