-- Annotation rows whose set geometry values cannot be drawn, with every problem found.
WITH p AS (
    SELECT annotation_id, annotation_type, list_sort(list_filter([
        CASE WHEN geometry.bbox2d IS NOT NULL AND (coalesce(isnan(geometry.bbox2d.x), false) OR coalesce(isnan(geometry.bbox2d.y), false)
             OR coalesce(isnan(geometry.bbox2d.width), false) OR coalesce(isnan(geometry.bbox2d.height), false)) THEN 'bbox_nan' END,
        CASE WHEN geometry.bbox2d IS NOT NULL AND (geometry.bbox2d.width < 0 OR geometry.bbox2d.height < 0) THEN 'bbox_negative_size' END,
        CASE WHEN geometry.keypoints.points IS NOT NULL AND geometry.keypoints.num_joints IS NOT NULL
             AND len(geometry.keypoints.points) <> geometry.keypoints.num_joints * 2
             AND len(geometry.keypoints.points) <> geometry.keypoints.num_joints * 3 THEN 'keypoints_length' END,
        CASE WHEN geometry.polygon.points IS NOT NULL AND len(geometry.polygon.points) < 3 THEN 'polygon_too_few_points' END,
        CASE WHEN geometry.polygon.points IS NOT NULL
             AND len(list_filter(geometry.polygon.points, lambda v: coalesce(len(v), -1) <> 2)) > 0 THEN 'polygon_bad_vertex' END
    ], lambda x: x IS NOT NULL)) AS problems
    FROM annotations
)
SELECT * FROM p WHERE len(problems) > 0
