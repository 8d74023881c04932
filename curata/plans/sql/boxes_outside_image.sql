-- 2-D boxes that reach beyond their image.
WITH sizes AS (
  SELECT asset_id, min(width)::DOUBLE AS iw, min(height)::DOUBLE AS ih FROM assets WHERE asset_id IS NOT NULL
  GROUP BY 1
  HAVING count(width) = count(*) AND count(height) = count(*) AND min(width) = max(width) AND min(height) = max(height)
     AND min(width) > 0 AND min(height) > 0
), boxes AS (
  SELECT annotation_id, asset_id, unnest(geometry.bbox2d) FROM annotations WHERE geometry.bbox2d IS NOT NULL
), sized AS (
  SELECT b.*, CASE WHEN coord_sys = 'relative' THEN 1.0::DOUBLE ELSE iw END AS w, CASE WHEN coord_sys = 'relative' THEN 1.0::DOUBLE ELSE ih END AS h
  FROM boxes b LEFT JOIN sizes USING (asset_id)
  WHERE NOT coalesce(isnan(x), false) AND NOT coalesce(isnan(y), false) AND NOT coalesce(isnan(width), false) AND NOT coalesce(isnan(height), false)
    AND coalesce(width, 0) >= 0 AND coalesce(height, 0) >= 0
    AND (coord_sys = 'relative' OR (coord_sys = 'pixel' AND iw IS NOT NULL))
), crossed AS (
  SELECT *, list_filter([CASE WHEN y + height > h + 1e-6 THEN 'bottom' END, CASE WHEN x < -1e-6 THEN 'left' END,
                         CASE WHEN x + width > w + 1e-6 THEN 'right' END, CASE WHEN y < -1e-6 THEN 'top' END], lambda s: s IS NOT NULL) AS sides
  FROM sized
)
SELECT annotation_id, asset_id, sides,
       CASE WHEN width > 0 THEN least(greatest(least(x + width, w) - greatest(x, 0), 0) / width, 1) WHEN x BETWEEN 0 AND w THEN 1 ELSE 0 END
     * CASE WHEN height > 0 THEN least(greatest(least(y + height, h) - greatest(y, 0), 0) / height, 1) WHEN y BETWEEN 0 AND h THEN 1 ELSE 0 END AS share_inside
FROM crossed WHERE len(sides) > 0
