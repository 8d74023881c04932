-- Distinct asset ids renumbered densely from 0 in ascending order.
SELECT asset_id AS old_asset_id, (row_number() OVER (ORDER BY asset_id) - 1)::BIGINT AS new_asset_id
FROM (SELECT DISTINCT asset_id FROM assets WHERE asset_id IS NOT NULL)
