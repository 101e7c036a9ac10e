-- Days of the largest positive and most negative step of each fitted curve; ties to the earliest day.
WITH c AS (SELECT DISTINCT ON (pixel, flag, method, day) pixel, flag, method, day, ndvi_fit FROM vegetation_curves),
r AS (SELECT *, ndvi_fit - lag(ndvi_fit) OVER (PARTITION BY pixel, flag, method ORDER BY day) AS rise FROM c)
SELECT pixel, flag, method,
       arg_min(day, (-rise, day)) FILTER (WHERE rise > 0) AS der_sos,
       arg_min(day, (rise, day)) FILTER (WHERE rise < 0) AS der_eos
FROM r GROUP BY pixel, flag, method
