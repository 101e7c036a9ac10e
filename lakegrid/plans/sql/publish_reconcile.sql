-- Files whose final attempt reports success, checked against the listing.
WITH a AS (SELECT DISTINCT ON (upload_id, local_path, attempt) * FROM upload_log),
f AS (SELECT upload_id, local_path, arg_max(a, attempt) AS last FROM a GROUP BY upload_id, local_path),
o AS (SELECT DISTINCT ON (bucket, key) bucket, key, size_b FROM lake_objects)
SELECT f.upload_id, f.local_path, f.last.bucket AS bucket, f.last.s3_key AS s3_key,
       o.key IS NOT NULL AS listed,
       coalesce(o.size_b = f.last.size_b, false) AS size_ok,
       CASE WHEN o.size_b = f.last.size_b THEN 'ok' WHEN o.key IS NULL THEN 'missing' ELSE 'size_mismatch' END AS verdict
FROM f LEFT JOIN o ON o.bucket = f.last.bucket AND o.key = f.last.s3_key
WHERE f.last.success
