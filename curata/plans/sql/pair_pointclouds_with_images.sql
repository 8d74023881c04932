-- Every point cloud compared with every image of its dataset.
WITH captures AS (
  SELECT DISTINCT asset_id, data_name, timestamp, lower(source_type) AS kind FROM assets
  WHERE asset_id IS NOT NULL AND data_name IS NOT NULL AND timestamp IS NOT NULL
)
SELECT c.asset_id, c.data_name, c.timestamp, i.asset_id AS image_id, i.timestamp AS image_timestamp
FROM captures c LEFT JOIN captures i ON i.data_name = c.data_name AND i.kind = 'image'
WHERE c.kind = 'pointcloud'
QUALIFY row_number() OVER (
  PARTITION BY c.asset_id, c.data_name, c.timestamp
  ORDER BY abs(epoch_us(i.timestamp) - epoch_us(c.timestamp)), i.timestamp, i.asset_id
) = 1
