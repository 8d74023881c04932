-- Class names that collide once case and surrounding white space are ignored.
SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS normal_name,
       list_sort(list(DISTINCT category_id) FILTER (WHERE category_id IS NOT NULL)) AS category_ids,
       list_sort(list(DISTINCT name)) AS names
FROM categories WHERE name IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT category_id) >= 2
