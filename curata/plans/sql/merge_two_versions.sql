-- Three-way merge of main into dev against base, one row per key with its status.
WITH v AS (
    SELECT branch, asset_id,
           {'asset_id': asset_id, 'data_name': data_name, 'filename': filename, 'uri': uri,
            'location': location, 'width': width, 'height': height} AS s
    FROM asset_branches
),
b AS (SELECT asset_id, s FROM v WHERE branch = 'base'),
m AS (SELECT asset_id, s FROM v WHERE branch = 'main'),
t AS (SELECT asset_id, s FROM v WHERE branch = 'dev'),
k AS (SELECT asset_id FROM b UNION SELECT asset_id FROM m UNION SELECT asset_id FROM t),
j AS (
    SELECT k.asset_id, b.s AS base, m.s AS src, t.s AS tgt
    FROM k LEFT JOIN b ON k.asset_id = b.asset_id LEFT JOIN m ON k.asset_id = m.asset_id LEFT JOIN t ON k.asset_id = t.asset_id
),
r AS (
    SELECT *, CASE WHEN src IS NOT DISTINCT FROM base THEN 'kept'
                   WHEN src IS NOT DISTINCT FROM tgt THEN 'same'
                   WHEN tgt IS NOT DISTINCT FROM base THEN
                        CASE WHEN base IS NULL THEN 'inserted' WHEN src IS NULL THEN 'deleted' ELSE 'updated' END
                   ELSE 'conflict' END AS status
    FROM j
),
o AS (SELECT asset_id, status, CASE WHEN status IN ('inserted', 'updated', 'deleted') THEN src ELSE tgt END AS merged FROM r)
SELECT asset_id, merged IS NOT NULL AS present, merged.data_name AS data_name, merged.filename AS filename,
       merged.uri AS uri, merged.location AS location, merged.width AS width, merged.height AS height, status
FROM o
