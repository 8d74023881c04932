-- Bucket, object key and unique archive entry name of every asset's media.
WITH r AS (
    SELECT DISTINCT asset_id, filename, uri FROM assets
    WHERE asset_id IS NOT NULL AND filename IS NOT NULL AND uri LIKE 's3a://%'
),
n AS (
    SELECT *,
           CASE WHEN contains(filename, '.') THEN regexp_replace(filename, '\.[^.]*$', '') ELSE filename END AS stem,
           regexp_extract(regexp_extract(uri, '[^/]*$'), '(\.[^.]*)$', 1) AS ext
    FROM r
),
k AS (SELECT *, stem || ext AS name, row_number() OVER (PARTITION BY stem || ext ORDER BY asset_id, uri) AS rn FROM n)
SELECT asset_id, uri, regexp_extract(uri, '^s3a://([^/]*)', 1) AS bucket,
       regexp_extract(uri, '^s3a://[^/]*/?(.*)$', 1) AS object_key,
       CASE WHEN rn = 1 THEN name ELSE stem || '_' || asset_id::VARCHAR || ext END AS entry_name
FROM k
