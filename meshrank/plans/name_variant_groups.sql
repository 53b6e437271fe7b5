-- Org and venue name forms shared by several ids.
WITH n AS (
  SELECT 'org' AS vtype, local_id, oname AS name FROM orgs WHERE oname IS NOT NULL
  UNION ALL SELECT 'venue', local_id, vname FROM venues WHERE vname IS NOT NULL),
f AS (SELECT vtype, local_id, name, trim(regexp_replace(lower(name), '[\s\pZ\x{0B}\x{85}]+', ' ', 'g')) AS form FROM n)
SELECT vtype, form, COUNT(DISTINCT local_id) AS ids, MIN(local_id) AS first_id, COUNT(DISTINCT name) AS names
FROM f WHERE form <> '' GROUP BY vtype, form HAVING COUNT(DISTINCT local_id) >= 2
