-- Assets linked by uris; the label with most annotations in a group wins.
WITH RECURSIVE named AS (
  SELECT DISTINCT asset_id, uri FROM assets WHERE asset_id IS NOT NULL AND uri IS NOT NULL
), reach AS (
  SELECT asset_id, asset_id AS other FROM assets WHERE asset_id IS NOT NULL
  UNION
  SELECT r.asset_id, b.asset_id FROM reach r JOIN named a ON a.asset_id = r.other JOIN named b ON b.uri = a.uri
), grouped AS (
  SELECT asset_id, min(other) AS lowest FROM reach GROUP BY 1
), labels AS (
  SELECT g.lowest, lower(regexp_replace(a.split_name, '^\s+|\s+$', '', 'g')) AS label
  FROM annotations a JOIN grouped g ON g.asset_id = a.asset_id
), votes AS (
  SELECT lowest, CASE label WHEN 'valid' THEN 'val' ELSE label END AS label, count(*) AS n
  FROM labels WHERE label IN ('train', 'val', 'valid', 'test') GROUP BY ALL
), winners AS (
  SELECT lowest, label FROM votes
  QUALIFY row_number() OVER (PARTITION BY lowest ORDER BY n DESC, list_position(['test', 'val', 'train'], label)) = 1
), settled AS (
  SELECT g.asset_id, coalesce(w.label, 'undef') AS split_name FROM grouped g LEFT JOIN winners w ON w.lowest = g.lowest
)
SELECT s.asset_id, s.split_name, count(*) FILTER (a.asset_id IS NOT NULL AND a.split_name IS DISTINCT FROM s.split_name) AS n_relabelled
FROM settled s LEFT JOIN annotations a ON a.asset_id = s.asset_id
GROUP BY ALL
