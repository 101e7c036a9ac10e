-- Keys for publishing the hazard folder to the staging bucket, collisions and a five-file preview flagged.
WITH s AS (SELECT DISTINCT path AS src FROM lake_files WHERE starts_with(path, '/data/lake/hazard/')),
p AS (SELECT src, 's3://lake-staging/domain=hazard/' || regexp_extract(src, '[^/]*$') AS dst FROM s)
SELECT src, dst, count(*) OVER (PARTITION BY dst) > 1 AS collision,
       src IN (SELECT src FROM p ORDER BY src LIMIT 5) AS in_preview
FROM p
