-- Typed incident rows in DuckDB SQL: placeholders to null, strict casts,
-- unreadable ids to -1; one row per raw row.
SELECT
  file_name,
  line_no,
  COALESCE(CASE WHEN regexp_full_match(id, ' *[+-]?[0-9]+ *') AND trim(id, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN TRY_CAST(trim(id, ' ') AS BIGINT) END, -1) AS id,
  CASE WHEN regexp_full_match(incident_number, ' *[+-]?[0-9]+ *') AND trim(incident_number, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN TRY_CAST(trim(incident_number, ' ') AS BIGINT) END AS incident_number,
  CASE WHEN regexp_full_match(exposure_number, ' *[+-]?[0-9]+ *') AND trim(exposure_number, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN TRY_CAST(trim(exposure_number, ' ') AS BIGINT) END AS exposure_number,
  CASE WHEN trim(address, ' ') IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN NULL ELSE address END AS address,
  CASE WHEN regexp_full_match(incident_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(incident_date, '%Y/%m/%d') AS DATE) END AS incident_date,
  CASE WHEN regexp_full_match(call_number, ' *[+-]?[0-9]+ *') AND trim(call_number, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN TRY_CAST(trim(call_number, ' ') AS BIGINT) END AS call_number,
  CASE WHEN trim(alarm_dttm, ' ') IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN NULL ELSE alarm_dttm END AS alarm_dttm,
  CASE WHEN trim(arrival_dttm, ' ') IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN NULL ELSE arrival_dttm END AS arrival_dttm,
  CASE WHEN trim(close_dttm, ' ') IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN NULL ELSE close_dttm END AS close_dttm,
  CASE WHEN trim(city, ' ') IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN NULL ELSE city END AS city,
  CASE WHEN trim(zipcode, ' ') IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN NULL ELSE zipcode END AS zipcode,
  CASE WHEN trim(battalion, ' ') IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN NULL ELSE battalion END AS battalion,
  CASE WHEN trim(station_area, ' ') IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN NULL ELSE station_area END AS station_area,
  CASE WHEN trim(box, ' ') IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN NULL ELSE box END AS box,
  CASE WHEN regexp_full_match(suppression_units, ' *[+-]?[0-9]+ *') AND trim(suppression_units, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN TRY_CAST(trim(suppression_units, ' ') AS BIGINT) END AS suppression_units,
  CASE WHEN regexp_full_match(suppression_personnel, ' *[+-]?[0-9]+ *') AND trim(suppression_personnel, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN TRY_CAST(trim(suppression_personnel, ' ') AS BIGINT) END AS suppression_personnel,
  CASE WHEN regexp_full_match(ems_units, ' *[+-]?[0-9]+ *') AND trim(ems_units, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN TRY_CAST(trim(ems_units, ' ') AS BIGINT) END AS ems_units,
  CASE WHEN regexp_full_match(ems_personnel, ' *[+-]?[0-9]+ *') AND trim(ems_personnel, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN TRY_CAST(trim(ems_personnel, ' ') AS BIGINT) END AS ems_personnel,
  CASE WHEN regexp_full_match(other_units, ' *[+-]?[0-9]+ *') AND trim(other_units, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN TRY_CAST(trim(other_units, ' ') AS BIGINT) END AS other_units,
  CASE WHEN regexp_full_match(other_personnel, ' *[+-]?[0-9]+ *') AND trim(other_personnel, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN TRY_CAST(trim(other_personnel, ' ') AS BIGINT) END AS other_personnel,
  CASE WHEN trim(first_unit_on_scene, ' ') IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN NULL ELSE first_unit_on_scene END AS first_unit_on_scene,
  CASE WHEN regexp_full_match(estimated_property_loss, ' *[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity) *') THEN TRY_CAST(trim(estimated_property_loss, ' ') AS DOUBLE) END AS estimated_property_loss,
  CASE WHEN regexp_full_match(estimated_contents_loss, ' *[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity) *') THEN TRY_CAST(trim(estimated_contents_loss, ' ') AS DOUBLE) END AS estimated_contents_loss,
  CASE WHEN regexp_full_match(fire_fatalities, ' *[+-]?[0-9]+ *') AND trim(fire_fatalities, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN TRY_CAST(trim(fire_fatalities, ' ') AS BIGINT) END AS fire_fatalities,
  CASE WHEN regexp_full_match(fire_injuries, ' *[+-]?[0-9]+ *') AND trim(fire_injuries, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN TRY_CAST(trim(fire_injuries, ' ') AS BIGINT) END AS fire_injuries,
  CASE WHEN regexp_full_match(civilian_fatalities, ' *[+-]?[0-9]+ *') AND trim(civilian_fatalities, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN TRY_CAST(trim(civilian_fatalities, ' ') AS BIGINT) END AS civilian_fatalities,
  CASE WHEN regexp_full_match(civilian_injuries, ' *[+-]?[0-9]+ *') AND trim(civilian_injuries, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN TRY_CAST(trim(civilian_injuries, ' ') AS BIGINT) END AS civilian_injuries,
  CASE WHEN regexp_full_match(number_of_alarms, ' *[+-]?[0-9]+ *') AND trim(number_of_alarms, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN TRY_CAST(trim(number_of_alarms, ' ') AS BIGINT) END AS number_of_alarms,
  CASE WHEN trim(primary_situation, ' ') IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN NULL ELSE primary_situation END AS primary_situation,
  CASE WHEN trim(mutual_aid, ' ') IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN NULL ELSE mutual_aid END AS mutual_aid,
  CASE WHEN trim(action_taken_primary, ' ') IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN NULL ELSE action_taken_primary END AS action_taken_primary,
  CASE WHEN trim(property_use, ' ') IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN NULL ELSE property_use END AS property_use,
  CASE WHEN regexp_full_match(supervisor_district, ' *[+-]?[0-9]+ *') AND trim(supervisor_district, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN TRY_CAST(trim(supervisor_district, ' ') AS BIGINT) END AS supervisor_district,
  CASE WHEN trim(neighborhood_district, ' ') IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN NULL ELSE neighborhood_district END AS neighborhood_district,
  CASE WHEN regexp_full_match(floor_of_fire_origin, ' *[+-]?[0-9]+ *') AND trim(floor_of_fire_origin, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN TRY_CAST(trim(floor_of_fire_origin, ' ') AS BIGINT) END AS floor_of_fire_origin,
  CASE WHEN regexp_full_match(number_of_floors_with_minimum_damage, ' *[+-]?[0-9]+ *') AND trim(number_of_floors_with_minimum_damage, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN TRY_CAST(trim(number_of_floors_with_minimum_damage, ' ') AS BIGINT) END AS number_of_floors_with_minimum_damage,
  CASE WHEN regexp_full_match(number_of_floors_with_significant_damage, ' *[+-]?[0-9]+ *') AND trim(number_of_floors_with_significant_damage, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN TRY_CAST(trim(number_of_floors_with_significant_damage, ' ') AS BIGINT) END AS number_of_floors_with_significant_damage,
  CASE WHEN regexp_full_match(number_of_floors_with_heavy_damage, ' *[+-]?[0-9]+ *') AND trim(number_of_floors_with_heavy_damage, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN TRY_CAST(trim(number_of_floors_with_heavy_damage, ' ') AS BIGINT) END AS number_of_floors_with_heavy_damage,
  CASE WHEN regexp_full_match(number_of_floors_with_extreme_damage, ' *[+-]?[0-9]+ *') AND trim(number_of_floors_with_extreme_damage, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN TRY_CAST(trim(number_of_floors_with_extreme_damage, ' ') AS BIGINT) END AS number_of_floors_with_extreme_damage,
  CASE WHEN regexp_full_match(number_of_sprinkler_heads_operating, ' *[+-]?[0-9]+ *') AND trim(number_of_sprinkler_heads_operating, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN TRY_CAST(trim(number_of_sprinkler_heads_operating, ' ') AS BIGINT) END AS number_of_sprinkler_heads_operating,
  CASE WHEN trim(point, ' ') IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN NULL ELSE point END AS point,
  CASE WHEN trim(data_as_of, ' ') IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') THEN NULL ELSE data_as_of END AS data_as_of
FROM incident_rows
