-- key=value folder segments as columns; the first of repeated keys wins; value ends at a second '='.
WITH o AS (
  SELECT DISTINCT bucket, key FROM lake_objects WHERE NOT suffix(key, '/')
), segs AS (
  SELECT bucket, key, string_split(key, '/') AS parts FROM o
), kv AS (
  SELECT bucket, key, parts,
         list_transform(list_filter(parts[1:len(parts) - 1], lambda s: strpos(s, '=') > 0),
                        lambda s: {'k': string_split(s, '=')[1], 'v': string_split(s, '=')[2]}) AS pairs
  FROM segs
)
SELECT bucket, key,
       list_filter(pairs, lambda p: p.k = 'domain')[1].v AS domain,
       list_filter(pairs, lambda p: p.k = 'type')[1].v AS type,
       list_filter(pairs, lambda p: p.k = 'source')[1].v AS source,
       list_filter(pairs, lambda p: p.k = 'region')[1].v AS region,
       list_filter(pairs, lambda p: p.k = 'processing')[1].v AS processing,
       list_filter(pairs, lambda p: p.k = 'level')[1].v AS level,
       list_filter(pairs, lambda p: p.k = 'time')[1].v AS time,
       list_filter(pairs, lambda p: p.k = 'variable')[1].v AS variable,
       parts[len(parts)] AS filename,
       's3://' || bucket || '/' || key AS s3_path
FROM kv
