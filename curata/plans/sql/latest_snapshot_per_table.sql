-- The head snapshot of every table on every branch.
SELECT branch, table_name,
       arg_max(snapshot_id, (committed_at, snapshot_id)) AS snapshot_id,
       max(committed_at) AS committed_at,
       arg_max(operation, (committed_at, snapshot_id)) AS operation,
       count(*)::BIGINT AS n_snapshots
FROM table_snapshots GROUP BY branch, table_name
