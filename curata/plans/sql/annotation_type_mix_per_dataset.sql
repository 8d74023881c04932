-- Annotation rows per dataset name and annotation type, with their share of the dataset.
WITH names AS (SELECT DISTINCT asset_id, data_name FROM assets WHERE asset_id IS NOT NULL),
counts AS (
    SELECT n.data_name, a.annotation_type, count(*)::BIGINT AS n_annotations
    FROM annotations a JOIN names n ON a.asset_id = n.asset_id
    GROUP BY n.data_name, a.annotation_type
)
SELECT data_name, annotation_type, n_annotations,
       (n_annotations / sum(n_annotations) OVER (PARTITION BY data_name))::DOUBLE AS share
FROM counts
