-- Placeholder hits per raw column and token, in DuckDB SQL.
SELECT column_name, trim(value, ' ') AS token, count(*) AS value_count
FROM (UNPIVOT (SELECT id, incident_number, exposure_number, address, incident_date, call_number, alarm_dttm, arrival_dttm, close_dttm, city, zipcode, battalion, station_area, box, suppression_units, suppression_personnel, ems_units, ems_personnel, other_units, other_personnel, first_unit_on_scene, estimated_property_loss, estimated_contents_loss, fire_fatalities, fire_injuries, civilian_fatalities, civilian_injuries, number_of_alarms, primary_situation, mutual_aid, action_taken_primary, property_use, supervisor_district, neighborhood_district, floor_of_fire_origin, number_of_floors_with_minimum_damage, number_of_floors_with_significant_damage, number_of_floors_with_heavy_damage, number_of_floors_with_extreme_damage, number_of_sprinkler_heads_operating, point, data_as_of FROM incident_rows) ON COLUMNS(*) INTO NAME column_name VALUE value)
WHERE trim(value, ' ') IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '')
GROUP BY 1, 2
