-- Dry run of merging main into every other branch: changes and conflicts per branch.
WITH v AS (
    SELECT branch, asset_id,
           {'asset_id': asset_id, 'data_name': data_name, 'filename': filename, 'uri': uri,
            'location': location, 'width': width, 'height': height} AS s
    FROM asset_branches
),
b AS (SELECT asset_id, s FROM v WHERE branch = 'base'),
m AS (SELECT asset_id, s FROM v WHERE branch = 'main'),
targets AS (SELECT DISTINCT branch FROM asset_branches WHERE branch NOT IN ('base', 'main')),
keys AS (
    SELECT branch, asset_id FROM v WHERE branch IN (SELECT branch FROM targets)
    UNION
    SELECT targets.branch, k.asset_id FROM targets, (SELECT asset_id FROM b UNION SELECT asset_id FROM m) k
),
j AS (
    SELECT keys.branch, keys.asset_id, b.s AS base, m.s AS src, t.s AS tgt
    FROM keys LEFT JOIN b ON keys.asset_id = b.asset_id LEFT JOIN m ON keys.asset_id = m.asset_id
    LEFT JOIN v t ON t.branch = keys.branch AND t.asset_id = keys.asset_id
),
r AS (
    SELECT *, CASE WHEN src IS NOT DISTINCT FROM base THEN 'kept'
                   WHEN src IS NOT DISTINCT FROM tgt THEN 'same'
                   WHEN tgt IS NOT DISTINCT FROM base THEN
                        CASE WHEN base IS NULL THEN 'inserted' WHEN src IS NULL THEN 'deleted' ELSE 'updated' END
                   ELSE 'conflict' END AS status
    FROM j
),
per_branch AS (
    SELECT t.branch,
           count(r.status) FILTER (WHERE r.status IN ('inserted', 'updated', 'deleted'))::BIGINT AS n_changes,
           count(r.status) FILTER (WHERE r.status = 'conflict')::BIGINT AS n_conflicts
    FROM targets t LEFT JOIN r ON t.branch = r.branch GROUP BY t.branch
)
SELECT branch, n_changes, n_conflicts, n_conflicts = 0 AS would_merge FROM per_branch
