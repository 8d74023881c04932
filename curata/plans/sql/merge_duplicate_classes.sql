-- Classes linked by names, followed to the lowest id that can be reached.
WITH RECURSIVE names AS (
  SELECT DISTINCT category_id, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name
  FROM categories WHERE category_id IS NOT NULL AND name IS NOT NULL
), reach AS (
  SELECT category_id, category_id AS other FROM categories WHERE category_id IS NOT NULL
  UNION
  SELECT r.category_id, b.category_id FROM reach r JOIN names a ON a.category_id = r.other JOIN names b ON b.name = a.name
), used AS (
  SELECT unnest(list_distinct(list_concat([category_id], coalesce(category_ids, [])))) AS category_id FROM annotations
), uses AS (SELECT category_id, count(*) AS n FROM used GROUP BY 1)
SELECT r.category_id, min(r.other) AS kept_category_id, coalesce(any_value(u.n), 0) AS n_annotations
FROM reach r LEFT JOIN uses u ON u.category_id = r.category_id
GROUP BY r.category_id
