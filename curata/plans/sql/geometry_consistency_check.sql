-- Annotation rows of a known type whose geometry does not match it.
WITH t AS (
    SELECT annotation_id, annotation_type, geometry,
           CASE annotation_type WHEN 'bbox2d' THEN 'bbox2d' WHEN 'seg_mask' THEN 'file_ref' WHEN 'bbox3d' THEN 'bbox3d'
                WHEN 'seg_poly' THEN 'polygon' WHEN 'keypoints' THEN 'keypoints' END AS expected,
           list_filter([CASE WHEN geometry.bbox2d IS NOT NULL THEN 'bbox2d' END,
                        CASE WHEN geometry.file_ref IS NOT NULL THEN 'file_ref' END,
                        CASE WHEN geometry.bbox3d IS NOT NULL THEN 'bbox3d' END,
                        CASE WHEN geometry.polygon IS NOT NULL THEN 'polygon' END,
                        CASE WHEN geometry.keypoints IS NOT NULL THEN 'keypoints' END], lambda x: x IS NOT NULL) AS present
    FROM annotations
)
SELECT annotation_id, annotation_type, list_sort(present) AS members
FROM t
WHERE expected IS NOT NULL AND (geometry IS NULL OR present <> [expected])
