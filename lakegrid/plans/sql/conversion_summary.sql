-- Outcome counts and failed sources of the raster and vector conversion batches.
WITH r AS (
  SELECT DISTINCT path AS src FROM lake_files WHERE regexp_matches(lower(regexp_extract(path, '[^/]*$')), '^.+\.(tif|tiff|tff|asc|img)$')
), v AS (
  SELECT DISTINCT path AS src FROM lake_files WHERE regexp_matches(lower(regexp_extract(path, '[^/]*$')), '^.+\.(gpkg|json|geojson|fgb|kml|gpx|shp)$')
), p AS (
  SELECT 'raster' AS kind, src, regexp_extract(src, '^(.*)/[^/]*$', 1) || '/' || regexp_replace(regexp_extract(src, '[^/]*$'), '\.[^.]*$', '') || '_cog.tif' AS dst,
         src IN (SELECT file_path FROM raster_bands) AS readable FROM r
  UNION ALL
  SELECT 'vector', src, regexp_extract(src, '^(.*)/[^/]*$', 1) || '/' || regexp_replace(regexp_extract(src, '[^/]*$'), '\.[^.]*$', '') || '.parquet',
         src IN (SELECT file_path FROM vector_features) FROM v
), o AS (
  SELECT kind, src, CASE WHEN count(*) OVER (PARTITION BY kind, dst) > 1 THEN 'collision'
                         WHEN dst IN (SELECT path FROM lake_files) THEN 'exists'
                         WHEN readable THEN 'converted' ELSE 'failed' END AS outcome FROM p
)
SELECT kind, count(*) FILTER (WHERE outcome = 'converted') AS converted, count(*) FILTER (WHERE outcome = 'failed') AS failed,
       count(*) FILTER (WHERE outcome = 'exists') AS "exists", count(*) FILTER (WHERE outcome = 'collision') AS collision,
       count(*) AS total, coalesce(list_sort(list(src) FILTER (WHERE outcome = 'failed')), []) AS failed_src
FROM o GROUP BY kind
