-- The three stored aggregates in long form, in DuckDB SQL.  Expects a
-- relation named latest_incident_rows (the typed table).
SELECT 'time' AS dimension,
       CAST(year(incident_date) AS INTEGER) AS incident_year,
       CAST(month(incident_date) AS INTEGER) AS incident_month,
       CAST(NULL AS VARCHAR) AS group_name,
       count(*) AS total_incidents,
       sum(estimated_property_loss) AS total_property_loss,
       sum(estimated_contents_loss) AS total_contents_loss
FROM latest_incident_rows
GROUP BY 2, 3
UNION ALL
SELECT 'district', NULL, NULL, neighborhood_district, count(*),
       sum(estimated_property_loss), sum(estimated_contents_loss)
FROM latest_incident_rows
GROUP BY neighborhood_district
UNION ALL
SELECT 'battalion', NULL, NULL, battalion, count(*),
       sum(estimated_property_loss), sum(estimated_contents_loss)
FROM latest_incident_rows
GROUP BY battalion
