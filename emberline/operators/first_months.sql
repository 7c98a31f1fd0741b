-- The ten earliest months of totals, undated first, in DuckDB SQL.  Expects incident_totals.
SELECT CAST(row_number() OVER (ORDER BY incident_year NULLS FIRST, incident_month NULLS FIRST) AS INTEGER) AS rank,
       incident_year, incident_month, total_incidents, total_property_loss, total_contents_loss
FROM incident_totals
WHERE dimension = 'time'
QUALIFY rank <= 10
