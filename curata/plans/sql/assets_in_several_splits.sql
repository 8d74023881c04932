-- Assets whose annotations carry more than one split label.
SELECT asset_id, list_sort(list(DISTINCT split_name)) AS split_names, count(*)::BIGINT AS n_annotations
FROM annotations WHERE asset_id IS NOT NULL AND split_name IS NOT NULL
GROUP BY asset_id HAVING count(DISTINCT split_name) >= 2
