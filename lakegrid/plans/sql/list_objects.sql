-- Distinct objects with their S3 URI, folder markers included.
SELECT DISTINCT ON (bucket, key) bucket, key AS path, size_b, last_modified, 's3://' || bucket || '/' || key AS uri
FROM lake_objects
