-- Distinct annotation rows that pass validation, without geometry.
WITH d AS (SELECT DISTINCT * FROM annotations),
a AS (SELECT DISTINCT asset_id FROM assets WHERE asset_id IS NOT NULL),
t AS (
    SELECT d.*,
           CASE d.annotation_type WHEN 'bbox2d' THEN 'bbox2d' WHEN 'seg_mask' THEN 'file_ref' WHEN 'bbox3d' THEN 'bbox3d'
                WHEN 'seg_poly' THEN 'polygon' WHEN 'keypoints' THEN 'keypoints' END AS expected,
           list_filter([CASE WHEN geometry.bbox2d IS NOT NULL THEN 'bbox2d' END,
                        CASE WHEN geometry.file_ref IS NOT NULL THEN 'file_ref' END,
                        CASE WHEN geometry.bbox3d IS NOT NULL THEN 'bbox3d' END,
                        CASE WHEN geometry.polygon IS NOT NULL THEN 'polygon' END,
                        CASE WHEN geometry.keypoints IS NOT NULL THEN 'keypoints' END], lambda x: x IS NOT NULL) AS present
    FROM d WHERE d.asset_id IN (SELECT asset_id FROM a)
)
SELECT annotation_id, split_name, asset_id, annotation_type, category_id, category_ids
FROM t
WHERE annotation_id IS NOT NULL AND expected IS NOT NULL AND geometry IS NOT NULL AND present = [expected]
  AND split_name IN ('train', 'val', 'test', 'undef')
