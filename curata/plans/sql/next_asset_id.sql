-- The largest asset_id, or -1 when there is none.
SELECT coalesce(max(asset_id), -1)::BIGINT AS max_asset_id FROM assets
