-- Count, sum, mean, min and max of valid stack cells per admin2 unit and band.
SELECT unit_code, band, count(v) AS count, sum(v) AS sum, avg(v) AS mean, min(v) AS min, max(v) AS max
FROM @_stack_cells@ c WHERE unit_code IS NOT NULL GROUP BY unit_code, band
