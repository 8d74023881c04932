-- Every pair of boxes of an asset is compared.
WITH sizes AS (
  SELECT asset_id, min(width)::DOUBLE AS iw, min(height)::DOUBLE AS ih FROM assets WHERE asset_id IS NOT NULL
  GROUP BY 1
  HAVING count(width) = count(*) AND count(height) = count(*) AND min(width) = max(width) AND min(height) = max(height)
     AND min(width) > 0 AND min(height) > 0
), boxes AS (
  SELECT annotation_id, asset_id, category_id, unnest(geometry.bbox2d)
  FROM (SELECT DISTINCT * FROM annotations WHERE geometry.bbox2d IS NOT NULL AND annotation_id IS NOT NULL AND asset_id IS NOT NULL)
), placed AS (
  SELECT annotation_id, asset_id, category_id, x * sx AS x, y * sy AS y, width * sx AS w, height * sy AS h, row_number() OVER () AS n
  FROM (SELECT b.*, CASE WHEN coord_sys = 'relative' THEN iw ELSE 1 END AS sx, CASE WHEN coord_sys = 'relative' THEN ih ELSE 1 END AS sy
        FROM boxes b LEFT JOIN sizes USING (asset_id)
        WHERE NOT isnan(x) AND NOT isnan(y) AND NOT isnan(width) AND NOT isnan(height) AND width > 0 AND height > 0
          AND (coord_sys = 'pixel' OR (coord_sys = 'relative' AND iw IS NOT NULL)))
), pairs AS (
  SELECT a.asset_id, a.annotation_id AS first_id, b.annotation_id AS second_id, coalesce(a.category_id = b.category_id, false) AS same_category,
         greatest(least(a.x + a.w, b.x + b.w) - greatest(a.x, b.x), 0) * greatest(least(a.y + a.h, b.y + b.h) - greatest(a.y, b.y), 0) AS common,
         a.w * a.h + b.w * b.h AS areas
  FROM placed a JOIN placed b ON a.asset_id = b.asset_id AND (a.annotation_id < b.annotation_id OR (a.annotation_id = b.annotation_id AND a.n < b.n))
)
SELECT asset_id, first_id, second_id, same_category, common / (areas - common) AS overlap FROM pairs WHERE common / (areas - common) >= 0.5
