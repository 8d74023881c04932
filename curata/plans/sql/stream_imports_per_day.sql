-- Import log rows and distinct users per dataset name and UTC day.
SELECT dataset_name, timezone('UTC', import_time)::DATE AS day, count(*)::BIGINT AS n_imports,
       count(DISTINCT username)::BIGINT AS n_users
FROM import_user GROUP BY ALL
