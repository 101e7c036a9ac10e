-- Header facts of band 1 of every listed raster.
SELECT DISTINCT ON (b.file_path) b.file_path AS path, b.driver, b.width, b.height, b.band_count, b.crs, f.size_b
FROM raster_bands b JOIN lake_files f ON f.path = b.file_path
ORDER BY b.file_path, b.band
