-- Tiles of geographic rasters overlapping lon 10..14, lat -2..2 with positive area.
WITH h AS (SELECT DISTINCT ON (file_path, band) file_path, band, transform FROM raster_bands WHERE crs IN ('WGS 84', 'EPSG:4326')),
t AS (
  SELECT t.tile_id, t.file_path, t.band, t.x0, t.y0, t.width, t.height,
         h.transform[1] + t.x0 * h.transform[2] AS lon0, h.transform[1] + (t.x0 + t.width) * h.transform[2] AS lon1,
         h.transform[4] - (t.y0 + t.height) * (-h.transform[6]) AS lat0, h.transform[4] - t.y0 * (-h.transform[6]) AS lat1
  FROM raster_tiles t JOIN h USING (file_path, band)
)
SELECT tile_id, file_path AS path, band, x0, y0, width, height FROM t
WHERE least(lon1, 14.0) > greatest(lon0, 10.0) AND least(lat1, 2.0) > greatest(lat0, -2.0)
