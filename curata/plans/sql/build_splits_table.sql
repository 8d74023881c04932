-- The splits table: ascending distinct annotated asset ids per dataset id and split name.
WITH a AS (SELECT DISTINCT asset_id, data_name FROM assets WHERE asset_id IS NOT NULL AND data_name IS NOT NULL),
d AS (SELECT DISTINCT dataset_id, data_name FROM dataset_info WHERE dataset_id IS NOT NULL AND data_name IS NOT NULL),
m AS (
    SELECT DISTINCT d.dataset_id, x.split_name, x.asset_id
    FROM annotations x JOIN a ON x.asset_id = a.asset_id JOIN d ON a.data_name = d.data_name
)
SELECT dataset_id, split_name, list_sort(list(asset_id)) AS asset_ids, count(*)::INTEGER AS count
FROM m GROUP BY dataset_id, split_name
