-- Venues and orgs that names suggest for papers and authors without one.
WITH m AS (
  SELECT DISTINCT 'published' AS rel, p.local_id AS src, v.local_id AS dst FROM papers p JOIN venues v
  ON trim(regexp_replace(lower(p.venue), '[\s\pZ\x{0B}\x{85}]+', ' ', 'g')) = trim(regexp_replace(lower(v.vname), '[\s\pZ\x{0B}\x{85}]+', ' ', 'g'))
  WHERE trim(regexp_replace(lower(p.venue), '[\s\pZ\x{0B}\x{85}]+', ' ', 'g')) <> '' AND p.local_id NOT IN (SELECT paper FROM publications WHERE paper IS NOT NULL)
  UNION ALL SELECT DISTINCT 'works_at', a.local_id, o.local_id FROM authors a JOIN orgs o
  ON trim(regexp_replace(lower(a.author_affi), '[\s\pZ\x{0B}\x{85}]+', ' ', 'g')) = trim(regexp_replace(lower(o.oname), '[\s\pZ\x{0B}\x{85}]+', ' ', 'g'))
  WHERE trim(regexp_replace(lower(a.author_affi), '[\s\pZ\x{0B}\x{85}]+', ' ', 'g')) <> '' AND a.local_id NOT IN (SELECT author FROM affiliations WHERE author IS NOT NULL))
SELECT rel, src, dst, COUNT(*) OVER (PARTITION BY rel, src) AS candidates FROM m
