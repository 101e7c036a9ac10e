-- 2020 national values spread over cells in proportion to the commodity's weight band.
WITH c AS (
  SELECT c.x, c.y, c.band, c.v AS w, u.iso3c FROM @_stack_cells@ c JOIN admin_units u USING (unit_code)
  WHERE c.v IS NOT NULL AND u.claimed_by IS NULL AND u.iso3c IS NOT NULL AND c.band IN (1, 2, 3, 4)
), k AS (SELECT * FROM (VALUES ('maize', 1), ('cattle', 2), ('sheep', 3), ('goat', 4)) t(commodity, band)),
n AS (SELECT DISTINCT ON (iso3c, commodity, year) iso3c, commodity, value_lcu FROM national_values WHERE year = 2020),
j AS (SELECT c.x, c.y, c.iso3c, k.commodity, c.w, n.value_lcu FROM c JOIN k USING (band) JOIN n USING (iso3c, commodity)),
t AS (SELECT iso3c, commodity, sum(w) AS wt FROM j GROUP BY iso3c, commodity)
SELECT j.x, j.y, j.iso3c, j.commodity, CASE WHEN t.wt <> 0 THEN j.value_lcu * j.w / t.wt END AS value_lcu
FROM j JOIN t USING (iso3c, commodity)
