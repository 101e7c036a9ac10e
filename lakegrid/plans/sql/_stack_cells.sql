-- Cells of the exposure stack paired by (x, y) with the admin2 code grid:
-- unit_code of the valid zone cell (NULL otherwise), band, and the value when valid.
WITH hb AS (SELECT DISTINCT ON (file_path, band) file_path, band, nodata FROM raster_bands),
cells AS (
  SELECT file_path, band, x0 + (i - 1) % width AS x, y0 + (i - 1) // width AS y, v FROM (
    SELECT file_path, band, x0, y0, width, unnest(cell_values) AS v, generate_subscripts(cell_values, 1) AS i
    FROM raster_tiles
    WHERE file_path IN ('/data/lake/exposure/stack/global/exposure_stack_v3.tif',
                        '/data/lake/boundaries/admin/global/admin2_codes.tif'))
),
judged AS (
  SELECT c.*, NOT (isnan(v) OR isinf(v)) AND NOT coalesce(abs(v - h.nodata) < 1e-6, false) AS ok
  FROM cells c JOIN hb h USING (file_path, band)
),
zone AS (
  SELECT x, y, CAST(CASE WHEN ok THEN v END AS BIGINT) AS unit_code FROM judged
  WHERE file_path = '/data/lake/boundaries/admin/global/admin2_codes.tif' AND band = 1 AND ok
)
SELECT z.unit_code, j.x, j.y, j.band, CASE WHEN j.ok THEN j.v END AS v
FROM judged j LEFT JOIN zone z USING (x, y)
WHERE j.file_path = '/data/lake/exposure/stack/global/exposure_stack_v3.tif'
