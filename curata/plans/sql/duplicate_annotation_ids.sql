-- annotation_id values held by several rows, with row and distinct whole-row counts.
WITH per_row AS (
    SELECT annotation_id, count(*) AS n
    FROM annotations
    GROUP BY annotation_id, split_name, asset_id, annotation_type, category_id, category_ids, geometry
)
SELECT annotation_id, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct_rows
FROM per_row GROUP BY annotation_id HAVING sum(n) > 1
