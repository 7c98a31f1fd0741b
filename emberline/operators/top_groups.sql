-- The ten districts and ten battalions with the most incidents, in DuckDB SQL.
-- Ties go to the smaller name, the null group first.  Expects incident_totals.
SELECT dimension, rank, group_name, total_incidents, total_property_loss, total_contents_loss
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY dimension
                                    ORDER BY total_incidents DESC, group_name ASC NULLS FIRST) AS INTEGER) AS rank
  FROM incident_totals
  WHERE dimension IN ('district', 'battalion')
)
WHERE rank <= 10
