-- Per valid id: rows, distinct versions, files, first and last file, in DuckDB SQL.
-- A version is the typed row without its file position.  Expects typed_incident_rows.
SELECT id, count(*) AS row_count,
       count(DISTINCT struct_pack(incident_number, exposure_number, address, incident_date, call_number, alarm_dttm, arrival_dttm, close_dttm, city, zipcode, battalion, station_area, box, suppression_units, suppression_personnel, ems_units, ems_personnel, other_units, other_personnel, first_unit_on_scene, estimated_property_loss, estimated_contents_loss, fire_fatalities, fire_injuries, civilian_fatalities, civilian_injuries, number_of_alarms, primary_situation, mutual_aid, action_taken_primary, property_use, supervisor_district, neighborhood_district, floor_of_fire_origin, number_of_floors_with_minimum_damage, number_of_floors_with_significant_damage, number_of_floors_with_heavy_damage, number_of_floors_with_extreme_damage, number_of_sprinkler_heads_operating, point, data_as_of)) AS versions,
       count(DISTINCT file_name) AS files,
       min(file_name) AS first_file,
       max(file_name) AS last_file
FROM typed_incident_rows
WHERE id <> -1
GROUP BY id
