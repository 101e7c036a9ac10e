-- Seasonal values minus the 1995-2014 historical mean of the same place, model, hazard and season.
WITH s AS @seasonal_values@,
b AS (
  SELECT admin0_name, admin1_name, admin2_name, model, hazard, season, avg(value) AS base FROM s
  WHERE scenario = 'historical' AND year BETWEEN 1995 AND 2014 GROUP BY ALL
)
SELECT s.*, '1995-2014' AS baseline_name, s.value - b.base AS anomaly
FROM s LEFT JOIN b ON s.admin0_name IS NOT DISTINCT FROM b.admin0_name AND s.admin1_name IS NOT DISTINCT FROM b.admin1_name
 AND s.admin2_name IS NOT DISTINCT FROM b.admin2_name AND s.model = b.model AND s.hazard = b.hazard AND s.season = b.season
