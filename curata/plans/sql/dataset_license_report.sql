-- Every distinct dataset row with its license name, url and status.
WITH lic AS (
    SELECT license_id,
           arg_min(name, (name IS NULL, name, url IS NULL, url)) AS license_name,
           arg_min(url, (name IS NULL, name, url IS NULL, url)) AS license_url
    FROM licenses WHERE license_id IS NOT NULL GROUP BY license_id
),
info AS (SELECT DISTINCT dataset_id, data_name, version, license_id FROM dataset_info)
SELECT i.dataset_id, i.data_name, i.version, i.license_id, l.license_name, l.license_url,
       CASE WHEN i.license_id IS NULL THEN 'none'
            WHEN l.license_id IS NULL THEN 'unknown'
            ELSE 'ok' END AS license_status
FROM info i LEFT JOIN lic l ON i.license_id = l.license_id
