-- Final verified outcome per file: the highest attempt, successful only with every byte sent.
WITH a AS (SELECT DISTINCT ON (upload_id, local_path, attempt) * FROM upload_log),
f AS (
  SELECT upload_id, local_path, count(*) AS attempts, arg_max(a, attempt) AS last FROM a GROUP BY upload_id, local_path
)
SELECT upload_id, local_path, last.s3_key AS s3_key, last.size_b AS size_b, CAST(attempts AS INTEGER) AS attempts,
       (last.success AND last.bytes_sent = last.size_b) AS success,
       CASE WHEN last.success AND last.bytes_sent = last.size_b THEN NULL
            WHEN last.success THEN 'size mismatch' ELSE last.error END AS error
FROM f
