-- Per stored uri the lowest asset_id is kept; every asset id maps to it.
WITH p AS (SELECT DISTINCT uri, asset_id FROM assets WHERE uri IS NOT NULL AND asset_id IS NOT NULL)
SELECT uri, asset_id, min(asset_id) OVER (PARTITION BY uri) AS kept_asset_id,
       asset_id = min(asset_id) OVER (PARTITION BY uri) AS is_kept
FROM p
