-- Stored objects no asset uri and no annotation mask uri refers to.
WITH refs AS (
    SELECT uri FROM assets WHERE uri IS NOT NULL
    UNION SELECT geometry.file_ref.uri FROM annotations WHERE geometry.file_ref.uri IS NOT NULL
)
SELECT uri, octet_length(content)::BIGINT AS size_bytes, last_modified
FROM media_objects WHERE uri NOT IN (SELECT uri FROM refs)
