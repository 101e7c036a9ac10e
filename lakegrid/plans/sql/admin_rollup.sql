-- Rural population (band 5) zonal sums rolled up to admin levels 2, 1 and 0.
WITH z AS (SELECT unit_code, sum(v) AS s FROM @_stack_cells@ c WHERE unit_code IS NOT NULL AND band = 5 GROUP BY unit_code),
n AS (SELECT u.admin0_name, u.admin1_name, u.admin2_name, z.s FROM z JOIN admin_units u USING (unit_code))
SELECT admin0_name, admin1_name, admin2_name, 2 AS level, sum(s) AS value FROM n GROUP BY admin0_name, admin1_name, admin2_name
UNION ALL
SELECT admin0_name, admin1_name, NULL, 1, sum(s) FROM n GROUP BY admin0_name, admin1_name
UNION ALL
SELECT admin0_name, NULL, NULL, 0, sum(s) FROM n GROUP BY admin0_name
