-- Files modified more than seven days before they landed, in DuckDB SQL.
SELECT file_name, modified_at, delivered_at,
       CAST(floor((epoch_us(delivered_at) - epoch_us(modified_at)) / 86400000000.0) AS BIGINT) AS age_days
FROM landing_files
WHERE epoch_us(delivered_at) - epoch_us(modified_at) > 7 * 86400000000
