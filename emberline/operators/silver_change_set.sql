-- Stored typed snapshot against a fresh rebuild, id by id, in DuckDB SQL.
-- Expects latest_incident_rows (the rebuild); reads incident_snapshot.
SELECT id, change,
       CASE WHEN change = 'update' THEN changed ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM (
  SELECT COALESCE(o.id, n.id) AS id,
         list_filter([
      CASE WHEN o.action_taken_primary IS DISTINCT FROM n.action_taken_primary THEN 'action_taken_primary' END,
      CASE WHEN o.address IS DISTINCT FROM n.address THEN 'address' END,
      CASE WHEN o.alarm_dttm IS DISTINCT FROM n.alarm_dttm THEN 'alarm_dttm' END,
      CASE WHEN o.arrival_dttm IS DISTINCT FROM n.arrival_dttm THEN 'arrival_dttm' END,
      CASE WHEN o.battalion IS DISTINCT FROM n.battalion THEN 'battalion' END,
      CASE WHEN o.box IS DISTINCT FROM n.box THEN 'box' END,
      CASE WHEN o.call_number IS DISTINCT FROM n.call_number THEN 'call_number' END,
      CASE WHEN o.city IS DISTINCT FROM n.city THEN 'city' END,
      CASE WHEN o.civilian_fatalities IS DISTINCT FROM n.civilian_fatalities THEN 'civilian_fatalities' END,
      CASE WHEN o.civilian_injuries IS DISTINCT FROM n.civilian_injuries THEN 'civilian_injuries' END,
      CASE WHEN o.close_dttm IS DISTINCT FROM n.close_dttm THEN 'close_dttm' END,
      CASE WHEN o.data_as_of IS DISTINCT FROM n.data_as_of THEN 'data_as_of' END,
      CASE WHEN o.ems_personnel IS DISTINCT FROM n.ems_personnel THEN 'ems_personnel' END,
      CASE WHEN o.ems_units IS DISTINCT FROM n.ems_units THEN 'ems_units' END,
      CASE WHEN o.estimated_contents_loss IS DISTINCT FROM n.estimated_contents_loss THEN 'estimated_contents_loss' END,
      CASE WHEN o.estimated_property_loss IS DISTINCT FROM n.estimated_property_loss THEN 'estimated_property_loss' END,
      CASE WHEN o.exposure_number IS DISTINCT FROM n.exposure_number THEN 'exposure_number' END,
      CASE WHEN o.fire_fatalities IS DISTINCT FROM n.fire_fatalities THEN 'fire_fatalities' END,
      CASE WHEN o.fire_injuries IS DISTINCT FROM n.fire_injuries THEN 'fire_injuries' END,
      CASE WHEN o.first_unit_on_scene IS DISTINCT FROM n.first_unit_on_scene THEN 'first_unit_on_scene' END,
      CASE WHEN o.floor_of_fire_origin IS DISTINCT FROM n.floor_of_fire_origin THEN 'floor_of_fire_origin' END,
      CASE WHEN o.incident_date IS DISTINCT FROM n.incident_date THEN 'incident_date' END,
      CASE WHEN o.incident_number IS DISTINCT FROM n.incident_number THEN 'incident_number' END,
      CASE WHEN o.mutual_aid IS DISTINCT FROM n.mutual_aid THEN 'mutual_aid' END,
      CASE WHEN o.neighborhood_district IS DISTINCT FROM n.neighborhood_district THEN 'neighborhood_district' END,
      CASE WHEN o.number_of_alarms IS DISTINCT FROM n.number_of_alarms THEN 'number_of_alarms' END,
      CASE WHEN o.number_of_floors_with_extreme_damage IS DISTINCT FROM n.number_of_floors_with_extreme_damage THEN 'number_of_floors_with_extreme_damage' END,
      CASE WHEN o.number_of_floors_with_heavy_damage IS DISTINCT FROM n.number_of_floors_with_heavy_damage THEN 'number_of_floors_with_heavy_damage' END,
      CASE WHEN o.number_of_floors_with_minimum_damage IS DISTINCT FROM n.number_of_floors_with_minimum_damage THEN 'number_of_floors_with_minimum_damage' END,
      CASE WHEN o.number_of_floors_with_significant_damage IS DISTINCT FROM n.number_of_floors_with_significant_damage THEN 'number_of_floors_with_significant_damage' END,
      CASE WHEN o.number_of_sprinkler_heads_operating IS DISTINCT FROM n.number_of_sprinkler_heads_operating THEN 'number_of_sprinkler_heads_operating' END,
      CASE WHEN o.other_personnel IS DISTINCT FROM n.other_personnel THEN 'other_personnel' END,
      CASE WHEN o.other_units IS DISTINCT FROM n.other_units THEN 'other_units' END,
      CASE WHEN o.point IS DISTINCT FROM n.point THEN 'point' END,
      CASE WHEN o.primary_situation IS DISTINCT FROM n.primary_situation THEN 'primary_situation' END,
      CASE WHEN o.property_use IS DISTINCT FROM n.property_use THEN 'property_use' END,
      CASE WHEN o.station_area IS DISTINCT FROM n.station_area THEN 'station_area' END,
      CASE WHEN o.supervisor_district IS DISTINCT FROM n.supervisor_district THEN 'supervisor_district' END,
      CASE WHEN o.suppression_personnel IS DISTINCT FROM n.suppression_personnel THEN 'suppression_personnel' END,
      CASE WHEN o.suppression_units IS DISTINCT FROM n.suppression_units THEN 'suppression_units' END,
      CASE WHEN o.zipcode IS DISTINCT FROM n.zipcode THEN 'zipcode' END
         ], lambda x: x IS NOT NULL) AS changed,
         CASE WHEN o.id IS NULL THEN 'insert'
              WHEN n.id IS NULL THEN 'only_old'
              WHEN len(list_filter([
      CASE WHEN o.action_taken_primary IS DISTINCT FROM n.action_taken_primary THEN 'action_taken_primary' END,
      CASE WHEN o.address IS DISTINCT FROM n.address THEN 'address' END,
      CASE WHEN o.alarm_dttm IS DISTINCT FROM n.alarm_dttm THEN 'alarm_dttm' END,
      CASE WHEN o.arrival_dttm IS DISTINCT FROM n.arrival_dttm THEN 'arrival_dttm' END,
      CASE WHEN o.battalion IS DISTINCT FROM n.battalion THEN 'battalion' END,
      CASE WHEN o.box IS DISTINCT FROM n.box THEN 'box' END,
      CASE WHEN o.call_number IS DISTINCT FROM n.call_number THEN 'call_number' END,
      CASE WHEN o.city IS DISTINCT FROM n.city THEN 'city' END,
      CASE WHEN o.civilian_fatalities IS DISTINCT FROM n.civilian_fatalities THEN 'civilian_fatalities' END,
      CASE WHEN o.civilian_injuries IS DISTINCT FROM n.civilian_injuries THEN 'civilian_injuries' END,
      CASE WHEN o.close_dttm IS DISTINCT FROM n.close_dttm THEN 'close_dttm' END,
      CASE WHEN o.data_as_of IS DISTINCT FROM n.data_as_of THEN 'data_as_of' END,
      CASE WHEN o.ems_personnel IS DISTINCT FROM n.ems_personnel THEN 'ems_personnel' END,
      CASE WHEN o.ems_units IS DISTINCT FROM n.ems_units THEN 'ems_units' END,
      CASE WHEN o.estimated_contents_loss IS DISTINCT FROM n.estimated_contents_loss THEN 'estimated_contents_loss' END,
      CASE WHEN o.estimated_property_loss IS DISTINCT FROM n.estimated_property_loss THEN 'estimated_property_loss' END,
      CASE WHEN o.exposure_number IS DISTINCT FROM n.exposure_number THEN 'exposure_number' END,
      CASE WHEN o.fire_fatalities IS DISTINCT FROM n.fire_fatalities THEN 'fire_fatalities' END,
      CASE WHEN o.fire_injuries IS DISTINCT FROM n.fire_injuries THEN 'fire_injuries' END,
      CASE WHEN o.first_unit_on_scene IS DISTINCT FROM n.first_unit_on_scene THEN 'first_unit_on_scene' END,
      CASE WHEN o.floor_of_fire_origin IS DISTINCT FROM n.floor_of_fire_origin THEN 'floor_of_fire_origin' END,
      CASE WHEN o.incident_date IS DISTINCT FROM n.incident_date THEN 'incident_date' END,
      CASE WHEN o.incident_number IS DISTINCT FROM n.incident_number THEN 'incident_number' END,
      CASE WHEN o.mutual_aid IS DISTINCT FROM n.mutual_aid THEN 'mutual_aid' END,
      CASE WHEN o.neighborhood_district IS DISTINCT FROM n.neighborhood_district THEN 'neighborhood_district' END,
      CASE WHEN o.number_of_alarms IS DISTINCT FROM n.number_of_alarms THEN 'number_of_alarms' END,
      CASE WHEN o.number_of_floors_with_extreme_damage IS DISTINCT FROM n.number_of_floors_with_extreme_damage THEN 'number_of_floors_with_extreme_damage' END,
      CASE WHEN o.number_of_floors_with_heavy_damage IS DISTINCT FROM n.number_of_floors_with_heavy_damage THEN 'number_of_floors_with_heavy_damage' END,
      CASE WHEN o.number_of_floors_with_minimum_damage IS DISTINCT FROM n.number_of_floors_with_minimum_damage THEN 'number_of_floors_with_minimum_damage' END,
      CASE WHEN o.number_of_floors_with_significant_damage IS DISTINCT FROM n.number_of_floors_with_significant_damage THEN 'number_of_floors_with_significant_damage' END,
      CASE WHEN o.number_of_sprinkler_heads_operating IS DISTINCT FROM n.number_of_sprinkler_heads_operating THEN 'number_of_sprinkler_heads_operating' END,
      CASE WHEN o.other_personnel IS DISTINCT FROM n.other_personnel THEN 'other_personnel' END,
      CASE WHEN o.other_units IS DISTINCT FROM n.other_units THEN 'other_units' END,
      CASE WHEN o.point IS DISTINCT FROM n.point THEN 'point' END,
      CASE WHEN o.primary_situation IS DISTINCT FROM n.primary_situation THEN 'primary_situation' END,
      CASE WHEN o.property_use IS DISTINCT FROM n.property_use THEN 'property_use' END,
      CASE WHEN o.station_area IS DISTINCT FROM n.station_area THEN 'station_area' END,
      CASE WHEN o.supervisor_district IS DISTINCT FROM n.supervisor_district THEN 'supervisor_district' END,
      CASE WHEN o.suppression_personnel IS DISTINCT FROM n.suppression_personnel THEN 'suppression_personnel' END,
      CASE WHEN o.suppression_units IS DISTINCT FROM n.suppression_units THEN 'suppression_units' END,
      CASE WHEN o.zipcode IS DISTINCT FROM n.zipcode THEN 'zipcode' END
                   ], lambda x: x IS NOT NULL)) > 0 THEN 'update'
              ELSE 'same' END AS change
  FROM incident_snapshot o FULL OUTER JOIN latest_incident_rows n ON o.id = n.id
)
