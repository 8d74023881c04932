-- Assets no annotation refers to, with their smallest dataset name.
SELECT asset_id, min(data_name) AS data_name
FROM assets
WHERE asset_id IS NOT NULL AND asset_id NOT IN (SELECT asset_id FROM annotations WHERE asset_id IS NOT NULL)
GROUP BY asset_id
