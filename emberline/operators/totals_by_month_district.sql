-- Totals per month and district, in DuckDB SQL.  Expects latest_incident_rows.
SELECT CAST(year(incident_date) AS INTEGER) AS incident_year,
       CAST(month(incident_date) AS INTEGER) AS incident_month,
       neighborhood_district AS district_name,
       count(*) AS total_incidents,
       sum(estimated_property_loss) AS total_property_loss,
       sum(estimated_contents_loss) AS total_contents_loss
FROM latest_incident_rows
GROUP BY 1, 2, 3
