-- Mask uris named by annotations that are not stored, with the rows naming each.
SELECT geometry.file_ref.uri AS uri, count(*)::BIGINT AS n_annotations
FROM annotations
WHERE geometry.file_ref.uri IS NOT NULL AND geometry.file_ref.uri NOT IN (SELECT uri FROM media_objects)
GROUP BY 1
