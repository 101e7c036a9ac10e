-- One grant per statement, action and resource; conditional statements grant their prefixes.
WITH s AS (
  SELECT bucket, unnest(json_extract(policy_json, '$.Statement[*]')) AS st FROM bucket_policies
), f AS (
  SELECT bucket, json_extract_string(st, '$.Sid') AS permission, json_extract_string(st, '$.Effect') AS effect,
         CASE WHEN json_type(json_extract(st, '$.Action')) = 'ARRAY' THEN json_extract_string(st, '$.Action[*]') ELSE [json_extract_string(st, '$.Action')] END AS actions,
         CASE WHEN json_type(json_extract(st, '$.Resource')) = 'ARRAY' THEN json_extract_string(st, '$.Resource[*]') ELSE [json_extract_string(st, '$.Resource')] END AS resources,
         coalesce(json_type(json_extract(st, '$.Condition')) <> 'NULL', false) AS has_condition,
         json_extract(st, '$.Condition.StringLike."s3:prefix"') AS pfx
  FROM s
), fa AS (
  SELECT bucket, permission, effect, has_condition, pfx, resources, unnest(actions) AS action FROM f
), e AS (
  SELECT bucket, permission, effect, has_condition, pfx, action, unnest(resources) AS resource FROM fa
), p AS (
  SELECT *, CASE WHEN pfx IS NULL THEN NULL WHEN json_type(pfx) = 'ARRAY' THEN json_extract_string(pfx, '$[*]') ELSE [json_extract_string(pfx, '$')] END AS prefixes FROM e
)
SELECT DISTINCT bucket, permission, action, effect, file FROM (
  SELECT bucket, permission, action, effect, replace(resource, 'arn:aws:s3:::', '') AS file FROM p WHERE NOT has_condition
  UNION ALL
  SELECT bucket, permission, action, effect, replace(resource, 'arn:aws:s3:::', '') || '/' || unnest(prefixes) AS file
  FROM p WHERE has_condition AND prefixes IS NOT NULL
)
