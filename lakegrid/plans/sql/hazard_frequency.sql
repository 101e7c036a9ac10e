-- Share of a timeframe's years whose Annual value passes each severity threshold.
WITH a AS (
  SELECT *, CASE WHEN scenario = 'historical' AND year BETWEEN 1995 AND 2014 THEN '1995-2014'
                 WHEN starts_with(scenario, 'ssp') AND year BETWEEN 2021 AND 2040 THEN '2021-2040'
                 WHEN starts_with(scenario, 'ssp') AND year BETWEEN 2041 AND 2060 THEN '2041-2060' END AS timeframe
  FROM @seasonal_values@ v WHERE season = 'Annual'
), t AS (
  SELECT * FROM (VALUES ('PTOT', 'moderate', -900.0), ('PTOT', 'severe', -800.0), ('PTOT', 'extreme', -700.0),
                        ('TAVG', 'moderate', 23.0), ('TAVG', 'severe', 24.0), ('TAVG', 'extreme', 25.0),
                        ('TMAX', 'moderate', 27.0), ('TMAX', 'severe', 28.0), ('TMAX', 'extreme', 29.0),
                        ('NDWS', 'moderate', 100.0), ('NDWS', 'severe', 120.0), ('NDWS', 'extreme', 140.0)) x(hazard, severity, thr)
)
SELECT a.admin0_name, a.admin1_name, a.admin2_name, a.scenario, a.model, a.hazard, a.timeframe, t.severity,
       count(*) AS n_years,
       avg(CASE WHEN (t.thr < 0 AND a.value <= -t.thr) OR (t.thr >= 0 AND a.value >= t.thr) THEN 1.0 ELSE 0.0 END) AS frequency
FROM a JOIN t ON t.hazard = a.hazard WHERE a.timeframe IS NOT NULL
GROUP BY a.admin0_name, a.admin1_name, a.admin2_name, a.scenario, a.model, a.hazard, a.timeframe, t.severity
