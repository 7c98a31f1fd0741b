-- Raw id texts that become the invalid key -1, with rows and files, in DuckDB SQL.
SELECT id AS raw_id, count(*) AS value_count, count(DISTINCT file_name) AS files
FROM incident_rows
WHERE id IS NULL
   OR trim(id, ' ') IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '')
   OR NOT (regexp_full_match(id, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(id, ' ') AS BIGINT) IS NOT NULL)
GROUP BY id
