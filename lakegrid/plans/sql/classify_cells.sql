-- Every cell with its grid position and class.
WITH hb AS (SELECT DISTINCT ON (file_path, band) file_path, band, nodata FROM raster_bands),
c AS (SELECT file_path, band, x0, y0, width, unnest(cell_values) AS value, generate_subscripts(cell_values, 1) AS i FROM raster_tiles)
SELECT c.file_path AS path, c.band, CAST(x0 + (i - 1) % width AS INTEGER) AS x, CAST(y0 + (i - 1) // width AS INTEGER) AS y, value,
       CASE WHEN isnan(value) OR isinf(value) THEN 'nan'
            WHEN h.nodata IS NOT NULL AND abs(value - h.nodata) < 1e-6 THEN 'nodata' ELSE 'valid' END AS class
FROM c LEFT JOIN hb h USING (file_path, band)
