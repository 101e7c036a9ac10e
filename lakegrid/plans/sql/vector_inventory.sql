-- Every layer with CRS, feature count, sorted field names and a NULL-geometry flag.
WITH f AS (SELECT DISTINCT ON (file_path, layer_index, fid) * FROM vector_features)
SELECT file_path, layer_index, min(layer) AS layer, min(crs) AS crs, count(*) AS feature_count,
       list_sort(list_distinct(flatten(list(json_keys(properties))))) AS fields,
       bool_or(geometry IS NULL) AS has_null_geometry
FROM f GROUP BY file_path, layer_index
