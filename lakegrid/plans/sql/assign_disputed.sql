-- Each disputed unit once per distinct claimant, with the claimant's country name.
WITH d AS (SELECT DISTINCT unit_code, admin0_name, unnest(claimed_by) AS claimant FROM admin_units WHERE claimed_by IS NOT NULL),
c AS (SELECT iso3c, min(admin0_name) AS claimant_name FROM admin_units
      WHERE admin1_name IS NULL AND admin2_name IS NULL AND iso3c IS NOT NULL GROUP BY iso3c)
SELECT d.unit_code, d.claimant, c.claimant_name, d.admin0_name FROM d LEFT JOIN c ON c.iso3c = d.claimant
