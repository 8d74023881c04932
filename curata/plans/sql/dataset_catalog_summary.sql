-- One overview row per registered dataset: assets, annotations, classes, sensors and license name.
WITH ds AS (
    SELECT dataset_id, data_name, min(license_id) AS license_id
    FROM dataset_info WHERE data_name IS NOT NULL GROUP BY dataset_id, data_name
),
named AS (SELECT * FROM assets WHERE data_name IS NOT NULL),
a AS (SELECT data_name, count(DISTINCT asset_id)::BIGINT AS n_assets FROM named GROUP BY data_name),
s AS (
    SELECT data_name, count(DISTINCT e)::BIGINT AS n_sensors
    FROM (SELECT data_name, unnest(sensor_id) AS e FROM named) WHERE e IS NOT NULL GROUP BY data_name
),
pairs AS (SELECT DISTINCT asset_id, data_name FROM named WHERE asset_id IS NOT NULL),
n AS (
    SELECT p.data_name, count(*)::BIGINT AS n_annotations, count(DISTINCT x.category_id)::BIGINT AS n_categories
    FROM annotations x JOIN pairs p ON x.asset_id = p.asset_id GROUP BY p.data_name
),
l AS (SELECT license_id, min(name) AS license_name FROM licenses WHERE license_id IS NOT NULL GROUP BY license_id)
SELECT ds.dataset_id, ds.data_name,
       coalesce(a.n_assets, 0)::BIGINT AS n_assets,
       coalesce(n.n_annotations, 0)::BIGINT AS n_annotations,
       coalesce(n.n_categories, 0)::BIGINT AS n_categories,
       coalesce(s.n_sensors, 0)::BIGINT AS n_sensors,
       l.license_name
FROM ds LEFT JOIN a ON ds.data_name = a.data_name
LEFT JOIN n ON ds.data_name = n.data_name
LEFT JOIN s ON ds.data_name = s.data_name
LEFT JOIN l ON ds.license_id = l.license_id
