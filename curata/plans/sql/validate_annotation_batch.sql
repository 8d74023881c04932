-- Distinct annotation rows with every reason they are rejected (empty when accepted).
WITH d AS (SELECT DISTINCT * FROM annotations),
v AS (SELECT annotation_id, count(*) AS versions FROM d WHERE annotation_id IS NOT NULL GROUP BY annotation_id),
a AS (SELECT DISTINCT asset_id FROM assets WHERE asset_id IS NOT NULL),
t AS (
    SELECT d.*,
           CASE d.annotation_type WHEN 'bbox2d' THEN 'bbox2d' WHEN 'seg_mask' THEN 'file_ref' WHEN 'bbox3d' THEN 'bbox3d'
                WHEN 'seg_poly' THEN 'polygon' WHEN 'keypoints' THEN 'keypoints' END AS expected,
           list_filter([CASE WHEN geometry.bbox2d IS NOT NULL THEN 'bbox2d' END,
                        CASE WHEN geometry.file_ref IS NOT NULL THEN 'file_ref' END,
                        CASE WHEN geometry.bbox3d IS NOT NULL THEN 'bbox3d' END,
                        CASE WHEN geometry.polygon IS NOT NULL THEN 'polygon' END,
                        CASE WHEN geometry.keypoints IS NOT NULL THEN 'keypoints' END], lambda x: x IS NOT NULL) AS present,
           v.versions, a.asset_id AS known_asset
    FROM d LEFT JOIN v ON d.annotation_id = v.annotation_id LEFT JOIN a ON d.asset_id = a.asset_id
)
SELECT annotation_id, split_name, asset_id, annotation_type, category_id, category_ids,
       list_sort(list_filter([
           CASE WHEN geometry IS NULL OR expected IS NULL OR present <> [expected] THEN 'bad_geometry' END,
           CASE WHEN split_name IS NULL OR split_name NOT IN ('train', 'val', 'test', 'undef') THEN 'bad_split' END,
           CASE WHEN expected IS NULL THEN 'bad_type' END,
           CASE WHEN versions > 1 THEN 'id_conflict' END,
           CASE WHEN annotation_id IS NULL THEN 'null_id' END,
           CASE WHEN known_asset IS NULL THEN 'unknown_asset' END], lambda x: x IS NOT NULL)) AS reasons
FROM t
