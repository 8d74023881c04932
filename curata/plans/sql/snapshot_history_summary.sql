-- Commit history per branch and table.
SELECT branch, table_name, count(*)::BIGINT AS n_snapshots, min(committed_at) AS first_commit,
       max(committed_at) AS last_commit, count(*) FILTER (WHERE parent_id IS NULL)::BIGINT AS n_roots,
       coalesce(sum(added_records) FILTER (WHERE operation = 'append'), 0)::BIGINT AS n_appended
FROM table_snapshots GROUP BY branch, table_name
