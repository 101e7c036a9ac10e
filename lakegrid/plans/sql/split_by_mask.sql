-- Highland and tropical cattle, rural, urban and total people per admin2 unit.
WITH w AS (
  SELECT unit_code, x, y, max(v) FILTER (WHERE band = 2) AS cattle, max(v) FILTER (WHERE band = 5) AS rural,
         max(v) FILTER (WHERE band = 6) AS urban, max(v) FILTER (WHERE band = 7) AS mask
  FROM @_stack_cells@ c WHERE unit_code IS NOT NULL GROUP BY unit_code, x, y
)
SELECT unit_code,
       coalesce(sum(cattle) FILTER (WHERE mask = 1), 0) AS cattle_highland,
       coalesce(sum(cattle) FILTER (WHERE mask = 0), 0) AS cattle_tropical,
       coalesce(sum(rural), 0) AS pop_rural, coalesce(sum(urban), 0) AS pop_urban,
       coalesce(sum(rural), 0) + coalesce(sum(urban), 0) AS pop_total
FROM w GROUP BY unit_code
