-- Final class of each renamed class, following the remap until it stops.
WITH RECURSIVE r AS (SELECT DISTINCT * FROM category_remap),
per AS (
    SELECT old_category_id AS old, count(*) AS n, any_value(new_category_id) AS new
    FROM r WHERE old_category_id IS NOT NULL GROUP BY old_category_id
),
walk(start_id, cur, hops, seen) AS (
    SELECT old, old, 0, [old] FROM per
    UNION ALL
    SELECT w.start_id, p.new, w.hops + 1, list_append(w.seen, p.new)
    FROM walk w JOIN per p ON p.old = w.cur
    WHERE p.n = 1 AND p.new IS NOT NULL AND p.new IN (SELECT old FROM per) AND NOT list_contains(w.seen, p.new)
),
last AS (SELECT start_id, arg_max(cur, hops) AS cur, max(hops) AS hops, arg_max(seen, hops) AS seen FROM walk GROUP BY start_id),
s AS (
    SELECT l.start_id, l.hops, p.n, p.new,
           CASE WHEN p.n > 1 THEN 'ambiguous'
                WHEN p.new IS NULL THEN 'retired'
                WHEN list_contains(l.seen, p.new) THEN 'cycle'
                ELSE 'ok' END AS status
    FROM last l JOIN per p ON p.old = l.cur
)
SELECT start_id AS old_category_id,
       CASE WHEN status = 'ok' THEN new END AS final_category_id,
       CASE WHEN status IN ('ok', 'retired') THEN hops + 1 END::INTEGER AS hops,
       status
FROM s
