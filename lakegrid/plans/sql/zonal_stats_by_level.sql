-- Zonal counts and sums at admin levels 1 and 0.
SELECT CAST(1 - grouping(admin1_name) AS INTEGER) AS level, admin0_name, admin1_name, band, sum(count) AS count, sum(sum) AS sum
FROM @zonal_stats@ z JOIN admin_units USING (unit_code)
GROUP BY GROUPING SETS ((admin0_name, admin1_name, band), (admin0_name, band))
