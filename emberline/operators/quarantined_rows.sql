-- Raw rows that cannot be typed cleanly, with their sorted reasons, in DuckDB SQL.
SELECT file_name, line_no, id, reasons
FROM (
  SELECT file_name, line_no, id,
         list_filter([
           CASE WHEN (incident_date IS NOT NULL AND trim(incident_date, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') AND NOT (regexp_full_match(incident_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND try_strptime(incident_date, '%Y/%m/%d') IS NOT NULL)) THEN 'bad_date' END,
           CASE WHEN (id IS NULL OR trim(id, ' ') IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') OR NOT (regexp_full_match(id, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(id, ' ') AS BIGINT) IS NOT NULL)) THEN 'bad_id' END,
           CASE WHEN (id IS NOT NULL AND trim(id, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') AND NOT (regexp_full_match(id, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(id, ' ') AS BIGINT) IS NOT NULL))
      OR (incident_number IS NOT NULL AND trim(incident_number, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') AND NOT (regexp_full_match(incident_number, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(incident_number, ' ') AS BIGINT) IS NOT NULL))
      OR (exposure_number IS NOT NULL AND trim(exposure_number, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') AND NOT (regexp_full_match(exposure_number, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(exposure_number, ' ') AS BIGINT) IS NOT NULL))
      OR (call_number IS NOT NULL AND trim(call_number, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') AND NOT (regexp_full_match(call_number, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(call_number, ' ') AS BIGINT) IS NOT NULL))
      OR (suppression_units IS NOT NULL AND trim(suppression_units, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') AND NOT (regexp_full_match(suppression_units, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(suppression_units, ' ') AS BIGINT) IS NOT NULL))
      OR (suppression_personnel IS NOT NULL AND trim(suppression_personnel, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') AND NOT (regexp_full_match(suppression_personnel, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(suppression_personnel, ' ') AS BIGINT) IS NOT NULL))
      OR (ems_units IS NOT NULL AND trim(ems_units, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') AND NOT (regexp_full_match(ems_units, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(ems_units, ' ') AS BIGINT) IS NOT NULL))
      OR (ems_personnel IS NOT NULL AND trim(ems_personnel, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') AND NOT (regexp_full_match(ems_personnel, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(ems_personnel, ' ') AS BIGINT) IS NOT NULL))
      OR (other_units IS NOT NULL AND trim(other_units, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') AND NOT (regexp_full_match(other_units, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(other_units, ' ') AS BIGINT) IS NOT NULL))
      OR (other_personnel IS NOT NULL AND trim(other_personnel, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') AND NOT (regexp_full_match(other_personnel, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(other_personnel, ' ') AS BIGINT) IS NOT NULL))
      OR (fire_fatalities IS NOT NULL AND trim(fire_fatalities, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') AND NOT (regexp_full_match(fire_fatalities, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(fire_fatalities, ' ') AS BIGINT) IS NOT NULL))
      OR (fire_injuries IS NOT NULL AND trim(fire_injuries, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') AND NOT (regexp_full_match(fire_injuries, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(fire_injuries, ' ') AS BIGINT) IS NOT NULL))
      OR (civilian_fatalities IS NOT NULL AND trim(civilian_fatalities, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') AND NOT (regexp_full_match(civilian_fatalities, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(civilian_fatalities, ' ') AS BIGINT) IS NOT NULL))
      OR (civilian_injuries IS NOT NULL AND trim(civilian_injuries, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') AND NOT (regexp_full_match(civilian_injuries, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(civilian_injuries, ' ') AS BIGINT) IS NOT NULL))
      OR (number_of_alarms IS NOT NULL AND trim(number_of_alarms, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') AND NOT (regexp_full_match(number_of_alarms, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(number_of_alarms, ' ') AS BIGINT) IS NOT NULL))
      OR (floor_of_fire_origin IS NOT NULL AND trim(floor_of_fire_origin, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') AND NOT (regexp_full_match(floor_of_fire_origin, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(floor_of_fire_origin, ' ') AS BIGINT) IS NOT NULL))
      OR (number_of_floors_with_minimum_damage IS NOT NULL AND trim(number_of_floors_with_minimum_damage, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') AND NOT (regexp_full_match(number_of_floors_with_minimum_damage, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(number_of_floors_with_minimum_damage, ' ') AS BIGINT) IS NOT NULL))
      OR (number_of_floors_with_significant_damage IS NOT NULL AND trim(number_of_floors_with_significant_damage, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') AND NOT (regexp_full_match(number_of_floors_with_significant_damage, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(number_of_floors_with_significant_damage, ' ') AS BIGINT) IS NOT NULL))
      OR (number_of_floors_with_heavy_damage IS NOT NULL AND trim(number_of_floors_with_heavy_damage, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') AND NOT (regexp_full_match(number_of_floors_with_heavy_damage, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(number_of_floors_with_heavy_damage, ' ') AS BIGINT) IS NOT NULL))
      OR (number_of_floors_with_extreme_damage IS NOT NULL AND trim(number_of_floors_with_extreme_damage, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') AND NOT (regexp_full_match(number_of_floors_with_extreme_damage, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(number_of_floors_with_extreme_damage, ' ') AS BIGINT) IS NOT NULL))
      OR (number_of_sprinkler_heads_operating IS NOT NULL AND trim(number_of_sprinkler_heads_operating, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') AND NOT (regexp_full_match(number_of_sprinkler_heads_operating, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(number_of_sprinkler_heads_operating, ' ') AS BIGINT) IS NOT NULL))
      OR (supervisor_district IS NOT NULL AND trim(supervisor_district, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') AND NOT (regexp_full_match(supervisor_district, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim(supervisor_district, ' ') AS BIGINT) IS NOT NULL))
      OR (estimated_property_loss IS NOT NULL AND trim(estimated_property_loss, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') AND NOT (regexp_full_match(estimated_property_loss, ' *[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity) *') AND TRY_CAST(trim(estimated_property_loss, ' ') AS DOUBLE) IS NOT NULL))
      OR (estimated_contents_loss IS NOT NULL AND trim(estimated_contents_loss, ' ') NOT IN ('NA', 'None', 'N None', 'N - None', 'N None present', 'N -Not present', 'null', 'UU - Undetermined', '') AND NOT (regexp_full_match(estimated_contents_loss, ' *[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity) *') AND TRY_CAST(trim(estimated_contents_loss, ' ') AS DOUBLE) IS NOT NULL))
                THEN 'bad_number' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM incident_rows
)
WHERE len(reasons) > 0
