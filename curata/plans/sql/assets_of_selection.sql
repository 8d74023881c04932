-- Asset rows referred to by the standard selection (val-split 2-D boxes on every tenth asset).
SELECT * FROM assets
WHERE asset_id IN (SELECT asset_id FROM annotations
                   WHERE annotation_type = 'bbox2d' AND split_name = 'val' AND asset_id % 10 = 0)
