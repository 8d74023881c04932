-- Stored media whose annotations, through every asset naming the uri, carry two or more split labels.
WITH p AS (SELECT DISTINCT asset_id, uri FROM assets WHERE asset_id IS NOT NULL AND uri IS NOT NULL),
j AS (SELECT p.uri, a.asset_id, a.split_name FROM annotations a JOIN p ON a.asset_id = p.asset_id WHERE a.split_name IS NOT NULL)
SELECT uri, list_sort(list(DISTINCT asset_id)) AS asset_ids, list_sort(list(DISTINCT split_name)) AS split_names,
       count(*)::BIGINT AS n_annotations
FROM j GROUP BY uri HAVING count(DISTINCT split_name) >= 2
