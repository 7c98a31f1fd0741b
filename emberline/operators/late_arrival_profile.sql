-- Rows per landed file by days from incident date to the UTC delivery date, in DuckDB SQL.
-- Expects typed_incident_rows.
SELECT file_name,
       CASE WHEN incident_date IS NULL THEN 'undated'
            WHEN lag < 0 THEN 'future'
            WHEN lag <= 7 THEN 'week'
            WHEN lag <= 90 THEN 'quarter'
            WHEN lag <= 365 THEN 'year'
            ELSE 'older' END AS lag_bucket,
       count(*) AS row_count
FROM (
  SELECT t.file_name, t.incident_date,
         CAST(floor(epoch(l.delivered_at) / 86400) AS BIGINT) - (t.incident_date - DATE '1970-01-01') AS lag
  FROM typed_incident_rows t JOIN landing_files l ON t.file_name = l.file_name
)
GROUP BY 1, 2
