-- Rain of the best method between each pair of season dates, both ends included.
WITH b AS (SELECT pixel, flag, method FROM @_best_fit@ q WHERE best),
d AS (SELECT * FROM @season_dates_der@ x JOIN @season_dates_trs@ y USING (pixel, flag, method)),
c AS (SELECT DISTINCT ON (pixel, flag, method, day) pixel, flag, method, day, rain_mm FROM vegetation_curves)
SELECT b.pixel, b.flag, b.method AS meth,
       CASE WHEN any_value(d.der_sos) IS NOT NULL AND any_value(d.der_eos) IS NOT NULL
            THEN coalesce(sum(c.rain_mm) FILTER (WHERE c.day BETWEEN d.der_sos AND d.der_eos), 0) END AS rain_der,
       CASE WHEN any_value(d.trs2_sos) IS NOT NULL AND any_value(d.trs2_eos) IS NOT NULL
            THEN coalesce(sum(c.rain_mm) FILTER (WHERE c.day BETWEEN d.trs2_sos AND d.trs2_eos), 0) END AS rain_trs2,
       CASE WHEN any_value(d.trs5_sos) IS NOT NULL AND any_value(d.trs5_eos) IS NOT NULL
            THEN coalesce(sum(c.rain_mm) FILTER (WHERE c.day BETWEEN d.trs5_sos AND d.trs5_eos), 0) END AS rain_trs5
FROM b JOIN d USING (pixel, flag, method) JOIN c USING (pixel, flag, method)
GROUP BY b.pixel, b.flag, b.method
