-- Per registered dataset name, its latest import (names matched trimmed and case-blind) and who made it.
WITH names AS (SELECT DISTINCT data_name FROM dataset_info WHERE data_name IS NOT NULL),
log AS (SELECT DISTINCT * FROM import_user WHERE dataset_name IS NOT NULL),
j AS (
    SELECT n.data_name, l.*,
           row_number() OVER (PARTITION BY n.data_name
                              ORDER BY l.import_time DESC NULLS LAST, l.username ASC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY n.data_name) AS n_imports
    FROM names n JOIN log l
      ON lower(regexp_replace(n.data_name, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(l.dataset_name, '^\s+|\s+$', '', 'g'))
)
SELECT n.data_name, j.import_time AS last_import, j.username, coalesce(j.n_imports, 0)::BIGINT AS n_imports
FROM names n LEFT JOIN (SELECT * FROM j WHERE rn = 1) j ON n.data_name = j.data_name
