-- Footer facts; GeoParquet fields from the primary column of a valid geo document.
WITH f AS (
  SELECT *, geo_metadata IS NOT NULL AND json_valid(geo_metadata) AND starts_with(geo_metadata, '{') AS ok FROM parquet_footers
), g AS (
  SELECT *, CASE WHEN ok THEN json_extract_string(geo_metadata, '$.primary_column') END AS pc FROM f
), c AS (
  SELECT *, CASE WHEN ok THEN map_extract_value(TRY_CAST(json_extract(geo_metadata, '$.columns') AS MAP(VARCHAR, JSON)), pc) END AS col
  FROM g
)
SELECT uri,
       CASE WHEN ok THEN json_extract_string(geo_metadata, '$.version') END AS gpq_schema,
       pc AS geom_col,
       CAST(json_extract(col, '$.bbox') AS DOUBLE[]) AS bbox,
       CASE WHEN NOT ok THEN NULL
            WHEN json_extract(col, '$.crs') IS NULL THEN 'EPSG:4326'
            WHEN json_type(json_extract(col, '$.crs')) = 'NULL' THEN NULL
            ELSE 'EPSG:' || CAST(CAST(json_extract(col, '$.crs.id.code') AS INTEGER) AS VARCHAR) END AS crs_proj,
       CASE WHEN NOT ok THEN NULL
            WHEN json_extract(col, '$.crs') IS NULL THEN 4326
            WHEN json_type(json_extract(col, '$.crs')) = 'NULL' THEN NULL
            ELSE CAST(json_extract(col, '$.crs.id.code') AS INTEGER) END AS crs,
       column_names AS columns, column_types AS dtypes, num_rows
FROM c
