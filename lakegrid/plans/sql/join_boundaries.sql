-- Places of the climate series with the units of the same names, NULL equal to NULL.
WITH f AS (SELECT DISTINCT admin0_name, admin1_name, admin2_name FROM climate_monthly)
SELECT f.admin0_name, f.admin1_name, f.admin2_name, u.unit_code, u.iso3c, u.gaul0_code, u.geometry
FROM f LEFT JOIN admin_units u
  ON f.admin0_name IS NOT DISTINCT FROM u.admin0_name AND f.admin1_name IS NOT DISTINCT FROM u.admin1_name
 AND f.admin2_name IS NOT DISTINCT FROM u.admin2_name
