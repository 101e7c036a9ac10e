-- Admin level from which names are NULL.
SELECT unit_code,
       CASE WHEN admin1_name IS NULL AND admin2_name IS NULL THEN 0
            WHEN admin1_name IS NOT NULL AND admin2_name IS NULL THEN 1
            WHEN admin1_name IS NOT NULL AND admin2_name IS NOT NULL THEN 2 END AS level
FROM admin_units
