-- Snapshots flagged to expire as of 2024-12-31 12:00 UTC: before 2024-12-24 04:00 and not among the newest five.
SELECT snapshot_id, branch, table_name, committed_at,
       committed_at < TIMESTAMPTZ '2024-12-24 04:00:00+00'
       AND row_number() OVER (PARTITION BY branch, table_name ORDER BY committed_at DESC, snapshot_id DESC) > 5 AS expired
FROM table_snapshots
