-- Per timeframe: model means of value and anomaly, then across-model mean and spread.
WITH a AS (
  SELECT *, CASE WHEN scenario = 'historical' AND year BETWEEN 1995 AND 2014 THEN '1995-2014'
                 WHEN starts_with(scenario, 'ssp') AND year BETWEEN 2021 AND 2040 THEN '2021-2040'
                 WHEN starts_with(scenario, 'ssp') AND year BETWEEN 2041 AND 2060 THEN '2041-2060' END AS timeframe
  FROM @anomalies@ x
), m AS (
  SELECT admin0_name, admin1_name, admin2_name, scenario, model, hazard, season, timeframe,
         avg(value) AS value, avg(anomaly) AS anomaly
  FROM a WHERE timeframe IS NOT NULL GROUP BY ALL
)
SELECT admin0_name, admin1_name, admin2_name, scenario, hazard, season, timeframe, '1995-2014' AS baseline_name,
       avg(value) AS value, avg(anomaly) AS anomaly, min(anomaly) AS min, max(anomaly) AS max, stddev_samp(anomaly) AS sd
FROM m GROUP BY admin0_name, admin1_name, admin2_name, scenario, hazard, season, timeframe
