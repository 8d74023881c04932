-- Distinct import log rows with every reason they cannot be trusted.
WITH log AS (SELECT DISTINCT * FROM import_user),
r AS (
    SELECT l.*, list_filter([
        CASE WHEN l.dataset_name IS NULL OR l.dataset_name NOT IN (SELECT data_name FROM dataset_info WHERE data_name IS NOT NULL) THEN 'unknown_dataset' END,
        CASE WHEN l.username IS NULL OR l.username NOT IN (SELECT username FROM annotate_user WHERE username IS NOT NULL) THEN 'unknown_user' END,
        CASE WHEN l.last_updated_time < l.import_time THEN 'update_before_import' END], lambda x: x IS NOT NULL) AS reasons
    FROM log l
)
SELECT username, import_time, last_updated_time, dataset_name, list_sort(reasons) AS reasons FROM r WHERE len(reasons) > 0
