-- Per user name: distinct imports, datasets touched, first import and last update.
SELECT username, count(*)::BIGINT AS n_imports, count(DISTINCT dataset_name)::BIGINT AS n_datasets,
       min(import_time) AS first_import, max(last_updated_time) AS last_update
FROM (SELECT DISTINCT * FROM import_user) GROUP BY username
