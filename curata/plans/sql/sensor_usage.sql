-- Distinct assets per sensor id named in asset sensor lists, whether the sensor exists and its type.
WITH pairs AS (
    SELECT DISTINCT asset_id, s AS sensor_id
    FROM (SELECT asset_id, unnest(sensor_id) AS s FROM assets WHERE asset_id IS NOT NULL)
    WHERE s IS NOT NULL
),
usage AS (SELECT sensor_id, count(*)::BIGINT AS n_assets FROM pairs GROUP BY sensor_id),
known AS (
    SELECT sensor_id, count(*) AS n, count(type) AS n_typed, min(type) AS tmin, max(type) AS tmax
    FROM sensors GROUP BY sensor_id
)
SELECT u.sensor_id, u.n_assets, k.n IS NOT NULL AS known,
       CASE WHEN k.n = k.n_typed AND k.tmin = k.tmax THEN k.tmin END AS type
FROM usage u LEFT JOIN known k ON u.sensor_id = k.sensor_id
