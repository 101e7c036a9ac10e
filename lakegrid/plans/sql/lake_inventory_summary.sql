-- Object count, bytes and latest change per bucket, domain and type.
WITH o AS (
  SELECT DISTINCT ON (bucket, key) bucket, key, size_b, last_modified FROM lake_objects WHERE NOT suffix(key, '/')
), kv AS (
  SELECT *, list_transform(list_filter(string_split(key, '/')[1:len(string_split(key, '/')) - 1], lambda s: strpos(s, '=') > 0),
                           lambda s: {'k': string_split(s, '=')[1], 'v': string_split(s, '=')[2]}) AS pairs FROM o
)
SELECT bucket, list_filter(pairs, lambda p: p.k = 'domain')[1].v AS domain, list_filter(pairs, lambda p: p.k = 'type')[1].v AS type,
       count(*) AS n_objects, sum(size_b) AS total_bytes, max(last_modified) AS latest
FROM kv GROUP BY ALL
