-- Sorted category ids (repeats kept) and their count per asset_id.
SELECT asset_id,
       coalesce(list_sort(list(category_id) FILTER (WHERE category_id IS NOT NULL)), []::INTEGER[]) AS category_id,
       count(category_id)::BIGINT AS count
FROM annotations GROUP BY asset_id
