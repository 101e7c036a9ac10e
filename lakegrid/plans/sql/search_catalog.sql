-- GeoParquet files whose bbox meets lon 10..14, lat -2..2 and whose object changed during 2024.
WITH p AS (SELECT * FROM @parquet_inventory@ x WHERE bbox IS NOT NULL AND len(bbox) >= 4),
o AS (SELECT DISTINCT ON (bucket, key) 's3://' || bucket || '/' || key AS uri, last_modified FROM lake_objects)
SELECT p.uri, p.bbox, o.last_modified, p.num_rows
FROM p JOIN o USING (uri)
WHERE p.bbox[1] <= 14 AND p.bbox[3] >= 10 AND p.bbox[2] <= 2 AND p.bbox[4] >= -2
  AND o.last_modified >= TIMESTAMP '2024-01-01 00:00:00' AND o.last_modified < TIMESTAMP '2025-01-01 00:00:00'
