-- Page 2 (500 rows per page) of annotations by annotation_id, then asset_id, NULLs first.
SELECT annotation_id, split_name, asset_id, annotation_type, category_id, category_ids,
       (row_number() OVER (ORDER BY annotation_id ASC NULLS FIRST, asset_id ASC NULLS FIRST))::BIGINT AS row_number
FROM annotations
QUALIFY row_number BETWEEN 501 AND 1000
