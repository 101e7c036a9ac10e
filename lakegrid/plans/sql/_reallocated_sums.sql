-- Zonal sums per country and band; a disputed unit counts for each of its claimants only.
WITH u AS (SELECT unit_code, claimed_by IS NOT NULL AS disputed,
                  unnest(CASE WHEN claimed_by IS NULL THEN [iso3c] ELSE list_distinct(claimed_by) END) AS iso3c FROM admin_units)
SELECT iso3c, CAST(band AS INTEGER) AS band, coalesce(sum(sum) FILTER (NOT disputed), 0) AS own_sum,
       coalesce(sum(sum) FILTER (disputed), 0) AS disputed_sum, own_sum + disputed_sum AS total
FROM @zonal_stats@ z JOIN u USING (unit_code) WHERE iso3c IS NOT NULL GROUP BY iso3c, band
