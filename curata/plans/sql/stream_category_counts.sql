-- Annotation rows and distinct assets per class.
SELECT category_id, count(*)::BIGINT AS n_annotations, count(DISTINCT asset_id)::BIGINT AS n_assets
FROM annotations GROUP BY category_id
