-- Distinct assets and uris per dataset name, source type and UTC capture month.
SELECT data_name, source_type,
       timezone('UTC', date_trunc('month', timezone('UTC', "timestamp"))) AS month,
       count(DISTINCT asset_id)::BIGINT AS n_assets, count(DISTINCT uri)::BIGINT AS n_uris
FROM assets WHERE asset_id IS NOT NULL
GROUP BY ALL
