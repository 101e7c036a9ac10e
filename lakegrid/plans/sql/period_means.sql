-- Mean per series, season and timeframe.
WITH s AS (
  SELECT *, CASE WHEN scenario = 'historical' AND year BETWEEN 1995 AND 2014 THEN '1995-2014'
                 WHEN starts_with(scenario, 'ssp') AND year BETWEEN 2021 AND 2040 THEN '2021-2040'
                 WHEN starts_with(scenario, 'ssp') AND year BETWEEN 2041 AND 2060 THEN '2041-2060' END AS timeframe
  FROM @seasonal_values@ v
)
SELECT admin0_name, admin1_name, admin2_name, scenario, model, hazard, season, timeframe, avg(value) AS value, count(*) AS n_years
FROM s WHERE timeframe IS NOT NULL GROUP BY ALL
