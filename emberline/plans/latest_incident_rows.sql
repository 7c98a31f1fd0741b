-- The typed table in DuckDB SQL: per id the typed row with the greatest
-- file_name, then line_no.  Expects a relation named typed_incident_rows.
SELECT * EXCLUDE (rn)
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) AS rn
  FROM typed_incident_rows
)
WHERE rn = 1
