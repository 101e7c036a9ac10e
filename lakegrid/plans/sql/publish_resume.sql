-- Files still to send: not verified, and not missing locally.
WITH a AS (SELECT DISTINCT ON (upload_id, local_path, attempt) * FROM upload_log),
f AS (SELECT upload_id, local_path, max(attempt) AS top, arg_max(a, attempt) AS last FROM a GROUP BY upload_id, local_path)
SELECT upload_id, last.bucket AS bucket, local_path, last.s3_key AS s3_key, CAST(top + 1 AS INTEGER) AS next_attempt
FROM f
WHERE NOT (last.success AND last.bytes_sent = last.size_b)
  AND coalesce(CASE WHEN last.success THEN 'size mismatch' ELSE last.error END, '') <> 'file not found'
