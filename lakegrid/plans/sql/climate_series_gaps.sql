-- Expected, present and missing months, NULL values and repeated rows per series.
WITH d AS (
  SELECT admin0_name, admin1_name, admin2_name, scenario, model, hazard, year, month, value, count(*) AS c
  FROM climate_monthly GROUP BY ALL
)
SELECT admin0_name, admin1_name, admin2_name, scenario, model, hazard,
       CAST(CASE WHEN scenario = 'historical' THEN 408 WHEN starts_with(scenario, 'ssp') THEN 552 END AS BIGINT) AS expected,
       count(value) AS present,
       CAST(CASE WHEN scenario = 'historical' THEN 408 WHEN starts_with(scenario, 'ssp') THEN 552 END AS BIGINT) - count(value) AS missing,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       CAST(sum(c) - count(*) AS BIGINT) AS repeated_rows
FROM d GROUP BY admin0_name, admin1_name, admin2_name, scenario, model, hazard
