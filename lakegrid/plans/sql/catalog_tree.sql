-- Root, one catalog per domain and one collection per domain and type, with object counts.
WITH o AS (SELECT DISTINCT bucket, key FROM lake_objects WHERE NOT suffix(key, '/')),
kv AS (
  SELECT list_transform(list_filter(string_split(key, '/')[1:len(string_split(key, '/')) - 1], lambda s: strpos(s, '=') > 0),
                        lambda s: {'k': string_split(s, '=')[1], 'v': string_split(s, '=')[2]}) AS pairs FROM o
), dt AS (
  SELECT list_filter(pairs, lambda p: p.k = 'domain')[1].v AS domain, list_filter(pairs, lambda p: p.k = 'type')[1].v AS type FROM kv
), c AS (SELECT domain, type, count(*) AS n FROM dt WHERE domain IS NOT NULL GROUP BY ALL)
SELECT 'domain=' || domain || '/type=' || type AS node_id, 'domain=' || domain AS parent_id, 2 AS depth,
       CAST([] AS VARCHAR[]) AS children, n AS n_objects,
       'root > domain=' || domain || ' > domain=' || domain || '/type=' || type AS path
FROM c WHERE type IS NOT NULL
UNION ALL
SELECT 'domain=' || domain, 'root', 1,
       coalesce(list_sort(list('domain=' || domain || '/type=' || type) FILTER (WHERE type IS NOT NULL)), []), sum(n),
       'root > domain=' || domain
FROM c GROUP BY domain
UNION ALL
SELECT 'root', NULL, 0, (SELECT coalesce(list_sort(list(DISTINCT 'domain=' || domain)), []) FROM c),
       (SELECT coalesce(sum(n), 0) FROM c), 'root'
