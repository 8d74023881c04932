-- Box and polygon labels of images, in pixels.
WITH sizes AS (
  SELECT asset_id, min(width)::DOUBLE AS iw, min(height)::DOUBLE AS ih FROM assets WHERE asset_id IS NOT NULL
  GROUP BY 1
  HAVING count(width) = count(*) AND count(height) = count(*) AND min(width) = max(width) AND min(height) = max(height)
     AND min(width) > 0 AND min(height) > 0 AND bool_and(coalesce(lower(source_type) = 'image', false))
), labels AS (
  SELECT l.*, geometry.bbox2d AS b, geometry.polygon AS p, iw, ih
  FROM (SELECT DISTINCT * FROM annotations) l JOIN sizes USING (asset_id)
  WHERE category_id IN (SELECT category_id FROM categories)
), boxes AS (
  SELECT annotation_id, asset_id, category_id, b, CASE WHEN b.coord_sys = 'relative' THEN iw ELSE 1 END AS sx, CASE WHEN b.coord_sys = 'relative' THEN ih ELSE 1 END AS sy
  FROM labels WHERE annotation_type = 'bbox2d' AND b IS NOT NULL AND b.coord_sys IN ('pixel', 'relative')
    AND NOT coalesce(isnan(b.x) OR isnan(b.y) OR isnan(b.width) OR isnan(b.height), false) AND NOT coalesce(b.width < 0 OR b.height < 0, false)
), polygons AS (
  SELECT annotation_id, asset_id, category_id, p.points AS v, CASE WHEN p.coord_sys = 'relative' THEN iw ELSE 1 END AS sx, CASE WHEN p.coord_sys = 'relative' THEN ih ELSE 1 END AS sy
  FROM labels WHERE annotation_type = 'seg_poly' AND p.points IS NOT NULL AND p.coord_sys IN ('pixel', 'relative')
    AND len(p.points) >= 3 AND len(list_filter(p.points, lambda v: coalesce(len(v), -1) <> 2)) = 0
), edges AS (
  SELECT *, list_min(list_transform(v, lambda q: q[1] * sx)) AS x1, list_max(list_transform(v, lambda q: q[1] * sx)) AS x2,
            list_min(list_transform(v, lambda q: q[2] * sy)) AS y1, list_max(list_transform(v, lambda q: q[2] * sy)) AS y2 FROM polygons
)
SELECT annotation_id, asset_id AS image_id, category_id, [b.x * sx, b.y * sy, b.width * sx, b.height * sy] AS bbox, []::DOUBLE[][] AS segmentation FROM boxes
UNION ALL
SELECT annotation_id, asset_id, category_id, [x1, y1, x2 - x1, y2 - y1], [flatten(list_transform(v, lambda q: [q[1] * sx, q[2] * sy]))] FROM edges
