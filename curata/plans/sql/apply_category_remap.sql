-- Annotations with category_id replaced by the remap's new id where it matches an old id (one pass).
WITH r AS (SELECT old_category_id, any_value(new_category_id) AS new_id FROM category_remap
           WHERE old_category_id IS NOT NULL GROUP BY old_category_id)
SELECT a.annotation_id, a.split_name, a.asset_id, a.annotation_type,
       CASE WHEN r.old_category_id IS NOT NULL THEN r.new_id ELSE a.category_id END AS category_id,
       a.category_ids
FROM annotations a LEFT JOIN r ON a.category_id = r.old_category_id
