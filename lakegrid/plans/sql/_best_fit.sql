-- Fit statistics without the p-value, and the lowest-RMSE method per pixel and season.
WITH c AS (SELECT DISTINCT ON (pixel, flag, method, day) * FROM vegetation_curves),
o AS (SELECT * FROM c WHERE ndvi_obs IS NOT NULL),
a AS (
  SELECT pixel, flag, method, count(*) AS n, var_pop(ndvi_obs) AS vo, var_pop(ndvi_fit) AS vf,
         sum((ndvi_obs - ndvi_fit) * (ndvi_obs - ndvi_fit)) AS sse
  FROM o GROUP BY ALL
), q AS (
  SELECT pixel, flag, method, n,
         CASE WHEN n >= 3 AND vo > 0 AND vf > 0 THEN 1 - sse / (n * vo) END AS NSE,
         CASE WHEN n >= 3 AND vo > 0 AND vf > 0 THEN sqrt(sse / n) END AS RMSE
  FROM a
)
SELECT *, row_number() OVER (PARTITION BY pixel, flag ORDER BY RMSE ASC NULLS LAST, method) = 1 AND RMSE IS NOT NULL AS best FROM q
