-- Maize value of production in US dollars rolled up to admin levels 2, 1 and 0.
WITH c AS (
  SELECT c.unit_code, c.x, c.y, c.v AS w, u.iso3c FROM @_stack_cells@ c JOIN admin_units u USING (unit_code)
  WHERE c.v IS NOT NULL AND u.claimed_by IS NULL AND u.iso3c IS NOT NULL AND c.band = 1
), n AS (SELECT DISTINCT ON (iso3c, commodity, year) iso3c, value_lcu, lcu_per_usd FROM national_values
         WHERE year = 2020 AND commodity = 'maize'),
j AS (SELECT c.*, n.value_lcu, n.lcu_per_usd FROM c JOIN n USING (iso3c)),
t AS (SELECT iso3c, sum(w) AS wt FROM j GROUP BY iso3c),
per AS (SELECT j.unit_code, sum(CASE WHEN t.wt <> 0 THEN j.value_lcu * j.w / t.wt END / j.lcu_per_usd) AS v
        FROM j JOIN t USING (iso3c) GROUP BY j.unit_code),
nm AS (SELECT u.admin0_name, u.admin1_name, u.admin2_name, per.v FROM per JOIN admin_units u USING (unit_code))
SELECT admin0_name, admin1_name, admin2_name, 2 AS level, sum(v) AS value_usd FROM nm GROUP BY admin0_name, admin1_name, admin2_name
UNION ALL SELECT admin0_name, admin1_name, NULL, 1, sum(v) FROM nm GROUP BY admin0_name, admin1_name
UNION ALL SELECT admin0_name, NULL, NULL, 0, sum(v) FROM nm GROUP BY admin0_name
