-- First days at or above 20% and 50% of the amplitude, and first days below them after the peak.
WITH c AS (SELECT DISTINCT ON (pixel, flag, method, day) pixel, flag, method, day, ndvi_fit AS f FROM vegetation_curves),
s AS (SELECT pixel, flag, method, min(f) AS mn, max(f) AS mx FROM c GROUP BY ALL),
p AS (SELECT c.pixel, c.flag, c.method, min(c.day) AS peak FROM c JOIN s USING (pixel, flag, method) WHERE c.f = s.mx GROUP BY ALL),
j AS (SELECT c.*, s.mn + 0.2 * (s.mx - s.mn) AS t2, s.mn + 0.5 * (s.mx - s.mn) AS t5, p.peak
      FROM c JOIN s USING (pixel, flag, method) JOIN p USING (pixel, flag, method))
SELECT pixel, flag, method,
       min(day) FILTER (WHERE f >= t2) AS trs2_sos, min(day) FILTER (WHERE day > peak AND f < t2) AS trs2_eos,
       min(day) FILTER (WHERE f >= t5) AS trs5_sos, min(day) FILTER (WHERE day > peak AND f < t5) AS trs5_eos
FROM j GROUP BY pixel, flag, method
