-- Non-empty stored objects whose bytes are identical, grouped by SHA-256.
SELECT sha256(content) AS sha256, octet_length(content)::BIGINT AS size_bytes, count(*)::BIGINT AS n_objects,
       min(uri) AS kept_uri
FROM media_objects WHERE octet_length(content) > 0
GROUP BY 1, 2 HAVING count(*) > 1
