-- Sensor rows named by any element of any asset's sensor list.
SELECT * FROM sensors
WHERE sensor_id IN (SELECT e FROM (SELECT unnest(sensor_id) AS e FROM assets) WHERE e IS NOT NULL)
