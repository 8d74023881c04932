-- Root and depth of each snapshot's lineage, following parent links.
WITH RECURSIVE walk(start_id, cur, parent, depth, seen) AS (
    SELECT snapshot_id, snapshot_id, parent_id, 0, [snapshot_id] FROM table_snapshots
    UNION ALL
    SELECT w.start_id, s.snapshot_id, s.parent_id, w.depth + 1, list_append(w.seen, s.snapshot_id)
    FROM walk w JOIN table_snapshots s ON s.snapshot_id = w.parent
    WHERE NOT list_contains(w.seen, w.parent)
),
last AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY start_id ORDER BY depth DESC) = 1)
SELECT start_id AS snapshot_id,
       CASE WHEN parent IS NOT NULL AND list_contains(seen, parent) THEN NULL ELSE cur END AS root_snapshot_id,
       CASE WHEN parent IS NOT NULL AND list_contains(seen, parent) THEN NULL ELSE depth END::INTEGER AS depth,
       CASE WHEN parent IS NULL THEN 'ok'
            WHEN list_contains(seen, parent) THEN 'cycle'
            ELSE 'broken' END AS status
FROM last
