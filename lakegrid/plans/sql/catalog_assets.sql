-- One asset per distinct object with a cataloged extension (case-sensitive).
WITH o AS (SELECT DISTINCT ON (bucket, key) bucket, key, size_b, last_modified FROM lake_objects),
a AS (
  SELECT bucket, key, size_b, last_modified,
         CASE WHEN strpos(key, '/') > 0 THEN regexp_extract(key, '^(.*)/[^/]*$', 1) ELSE '' END AS item,
         regexp_extract(key, '[^/]*$') AS filename
  FROM o
), e AS (
  SELECT *, regexp_extract(filename, '\.([^.]*)$', 1) AS ext, regexp_extract(filename, '^(.*)\.[^.]*$', 1) AS name
  FROM a WHERE strpos(filename, '.') > 0
), m AS (
  SELECT * FROM (VALUES ('geojson', 'application/geo+json'), ('parquet', 'application/vnd.apache.parquet'),
                        ('gpkg', 'application/geopackage+sqlite3'), ('shp', 'application/vnd.shp'), ('csv', 'text/plain'),
                        ('json', 'application/json'), ('txt', 'text/plain'), ('html', 'text/html'), ('md', 'text/markdown')) t(ext, media_type)
)
SELECT e.bucket, e.item, e.name || '_' || e.ext AS asset_key,
       'https://' || e.bucket || '.s3.amazonaws.com/' || e.key AS href, 's3://' || e.bucket || '/' || e.key AS s3_href,
       m.media_type, e.size_b AS size, strftime(e.last_modified, '%Y-%m-%dT%H:%M:%SZ') AS last_modified,
       CASE WHEN e.ext = 'parquet' THEN p.gpq_schema END AS geoparquet
FROM e JOIN m USING (ext) LEFT JOIN @parquet_inventory@ p ON p.uri = 's3://' || e.bucket || '/' || e.key
