-- Three-month seasons (named by their months, dated by the last one) and Annual values;
-- sums for PTOT and NDWS, means otherwise; incomplete seasons dropped.
WITH m AS (
  SELECT * FROM (SELECT DISTINCT ON (admin0_name, admin1_name, admin2_name, scenario, model, hazard, year, month) *
                 FROM climate_monthly) WHERE value IS NOT NULL
), s AS (
  SELECT admin0_name, admin1_name, admin2_name, scenario, model, hazard,
         ['NDJ','DJF','JFM','FMA','MAM','AMJ','MJJ','JJA','JAS','ASO','SON','OND'][((month + k - 1) % 12) + 1] AS season,
         CAST(year + CASE WHEN month + k > 12 THEN 1 ELSE 0 END AS INTEGER) AS year, value, 3 AS need
  FROM m, range(0, 3) t(k)
  UNION ALL
  SELECT admin0_name, admin1_name, admin2_name, scenario, model, hazard, 'Annual', CAST(year AS INTEGER), value, 12 FROM m
)
SELECT admin0_name, admin1_name, admin2_name, scenario, model, hazard, season, year,
       CASE WHEN hazard IN ('PTOT', 'NDWS') THEN sum(value) ELSE avg(value) END AS value
FROM s GROUP BY admin0_name, admin1_name, admin2_name, scenario, model, hazard, season, year
HAVING count(*) = max(need)
