-- Annotation rows and distinct assets per dataset name and split label.
WITH names AS (SELECT DISTINCT asset_id, data_name FROM assets WHERE asset_id IS NOT NULL)
SELECT n.data_name, a.split_name, count(*)::BIGINT AS n_annotations, count(DISTINCT a.asset_id)::BIGINT AS n_assets
FROM annotations a JOIN names n ON a.asset_id = n.asset_id
GROUP BY n.data_name, a.split_name
