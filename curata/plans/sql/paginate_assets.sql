-- Page 3 (50 rows per page) of assets by capture time, then asset_id, NULLs first.
SELECT *, (row_number() OVER (ORDER BY "timestamp" ASC NULLS FIRST, asset_id ASC NULLS FIRST))::BIGINT AS row_number
FROM assets
QUALIFY row_number BETWEEN 101 AND 150
