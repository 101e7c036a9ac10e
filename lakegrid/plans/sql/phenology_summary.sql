-- DER season dates of well-fitted pixels summarised per admin1 and season.
WITH b AS (SELECT pixel, flag, method FROM @_best_fit@ q WHERE best AND NSE >= 0.5),
d AS (SELECT b.pixel, b.flag, date_diff('day', DATE '1970-01-01', der_sos) AS sos, date_diff('day', DATE '1970-01-01', der_eos) AS eos
      FROM b JOIN @season_dates_der@ x USING (pixel, flag, method)),
p AS (SELECT pixel, flag, min(admin0_name) AS admin0_name, min(admin1_name) AS admin1_name FROM vegetation_curves GROUP BY ALL),
j AS (SELECT * FROM d JOIN p USING (pixel, flag))
SELECT admin0_name, admin1_name, flag, count(*) AS n_pixels,
       DATE '1970-01-01' + CAST(floor(avg(sos) + 0.5) AS INTEGER) AS sos_mean,
       DATE '1970-01-01' + CAST(quantile_disc(sos, 0.5) AS INTEGER) AS sos_median,
       DATE '1970-01-01' + CAST(min(sos) AS INTEGER) AS sos_min, DATE '1970-01-01' + CAST(max(sos) AS INTEGER) AS sos_max,
       DATE '1970-01-01' + CAST(floor(avg(eos) + 0.5) AS INTEGER) AS eos_mean,
       DATE '1970-01-01' + CAST(quantile_disc(eos, 0.5) AS INTEGER) AS eos_median,
       DATE '1970-01-01' + CAST(min(eos) AS INTEGER) AS eos_min, DATE '1970-01-01' + CAST(max(eos) AS INTEGER) AS eos_max
FROM j GROUP BY admin0_name, admin1_name, flag
