-- Groups of raw rows equal in all CSV columns, delivered more than once, in DuckDB SQL.
WITH per_file AS (
  SELECT id, incident_number, exposure_number, address, incident_date, call_number, alarm_dttm, arrival_dttm, close_dttm, city, zipcode, battalion, station_area, box, suppression_units, suppression_personnel, ems_units, ems_personnel, other_units, other_personnel, first_unit_on_scene, estimated_property_loss, estimated_contents_loss, fire_fatalities, fire_injuries, civilian_fatalities, civilian_injuries, number_of_alarms, primary_situation, mutual_aid, action_taken_primary, property_use, supervisor_district, neighborhood_district, floor_of_fire_origin, number_of_floors_with_minimum_damage, number_of_floors_with_significant_damage, number_of_floors_with_heavy_damage, number_of_floors_with_extreme_damage, number_of_sprinkler_heads_operating, point, data_as_of, file_name, count(*) AS n, min(line_no) AS first_line
  FROM incident_rows
  GROUP BY ALL
)
SELECT arg_min(file_name, file_name) AS first_file,
       arg_min(first_line, file_name) AS first_line,
       any_value(id) AS id,
       sum(n) AS copies,
       count(*) AS files
FROM per_file
GROUP BY id, incident_number, exposure_number, address, incident_date, call_number, alarm_dttm, arrival_dttm, close_dttm, city, zipcode, battalion, station_area, box, suppression_units, suppression_personnel, ems_units, ems_personnel, other_units, other_personnel, first_unit_on_scene, estimated_property_loss, estimated_contents_loss, fire_fatalities, fire_injuries, civilian_fatalities, civilian_injuries, number_of_alarms, primary_situation, mutual_aid, action_taken_primary, property_use, supervisor_district, neighborhood_district, floor_of_fire_origin, number_of_floors_with_minimum_damage, number_of_floors_with_significant_damage, number_of_floors_with_heavy_damage, number_of_floors_with_extreme_damage, number_of_sprinkler_heads_operating, point, data_as_of
HAVING sum(n) > 1
