-- Annotation references to assets or categories that do not exist.
WITH a AS (SELECT DISTINCT asset_id FROM assets WHERE asset_id IS NOT NULL),
c AS (SELECT DISTINCT category_id::BIGINT AS id FROM categories WHERE category_id IS NOT NULL),
refs AS (
    SELECT annotation_id, 'asset_id' AS column_name, asset_id AS ref_value FROM annotations
    WHERE asset_id IS NOT NULL AND asset_id NOT IN (SELECT asset_id FROM a)
    UNION ALL
    SELECT annotation_id, 'category_id', category_id::BIGINT FROM annotations
    WHERE category_id IS NOT NULL AND category_id::BIGINT NOT IN (SELECT id FROM c)
    UNION ALL
    SELECT annotation_id, 'category_ids', e FROM (
        SELECT annotation_id, unnest(list_distinct(category_ids))::BIGINT AS e FROM annotations
    ) WHERE e IS NOT NULL AND e NOT IN (SELECT id FROM c)
)
SELECT annotation_id, column_name, ref_value, count(*)::BIGINT AS n_rows FROM refs GROUP BY ALL
