-- Every listed file with folder, name, stem and lower-case extension.
SELECT path,
       CASE WHEN strpos(path, '/') > 0 THEN regexp_extract(path, '^(.*)/[^/]*$', 1) END AS folder,
       regexp_extract(path, '[^/]*$') AS name,
       CASE WHEN regexp_matches(regexp_extract(path, '[^/]*$'), '^.+\.[^.]*$')
            THEN regexp_extract(regexp_extract(path, '[^/]*$'), '^(.+)\.[^.]*$', 1)
            ELSE regexp_extract(path, '[^/]*$') END AS stem,
       CASE WHEN regexp_matches(regexp_extract(path, '[^/]*$'), '^.+\.[^.]*$')
            THEN lower(regexp_extract(regexp_extract(path, '[^/]*$'), '^.+\.([^.]*)$', 1)) END AS ext,
       size_b, modified_at
FROM lake_files
