-- Across-model statistics of non-NULL anomalies.
SELECT admin0_name, admin1_name, admin2_name, scenario, hazard, season, year, count(model) AS n_models,
       avg(anomaly) AS mean, min(anomaly) AS min, max(anomaly) AS max, stddev_samp(anomaly) AS sd
FROM @anomalies@ a WHERE anomaly IS NOT NULL
GROUP BY admin0_name, admin1_name, admin2_name, scenario, hazard, season, year
