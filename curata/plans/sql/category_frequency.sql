-- Label classes ranked by annotation rows, with distinct assets and the smallest class name.
WITH counts AS (
    SELECT category_id, count(*)::BIGINT AS n_annotations, count(DISTINCT asset_id)::BIGINT AS n_assets
    FROM annotations GROUP BY category_id
),
names AS (SELECT category_id, min(name) AS name FROM categories WHERE category_id IS NOT NULL GROUP BY category_id)
SELECT c.category_id, n.name, c.n_annotations, c.n_assets,
       (rank() OVER (ORDER BY c.n_annotations DESC))::INTEGER AS rank
FROM counts c LEFT JOIN names n ON c.category_id = n.category_id
