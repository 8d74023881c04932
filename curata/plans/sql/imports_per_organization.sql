-- Distinct import log rows per annotator organization, matched by exact user name.
WITH log AS (SELECT DISTINCT * FROM import_user),
orgs AS (SELECT DISTINCT username, organization FROM annotate_user WHERE username IS NOT NULL AND organization IS NOT NULL)
SELECT o.organization, count(*)::BIGINT AS n_imports, count(DISTINCT l.username)::BIGINT AS n_users
FROM log l LEFT JOIN orgs o ON l.username = o.username
GROUP BY o.organization
