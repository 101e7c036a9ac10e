-- Sheep share of small ruminants per admin2 unit, over cells where both are valid.
WITH w AS (
  SELECT unit_code, x, y, max(v) FILTER (WHERE band = 3) AS sheep, max(v) FILTER (WHERE band = 4) AS goat
  FROM @_stack_cells@ c WHERE unit_code IS NOT NULL GROUP BY unit_code, x, y
), s AS (
  SELECT unit_code, coalesce(sum(sheep) FILTER (WHERE sheep IS NOT NULL AND goat IS NOT NULL), 0) AS sheep,
         coalesce(sum(goat) FILTER (WHERE sheep IS NOT NULL AND goat IS NOT NULL), 0) AS goat
  FROM w GROUP BY unit_code
)
SELECT unit_code, sheep, goat, CASE WHEN sheep + goat <> 0 THEN sheep / (sheep + goat) END AS share FROM s
