-- Relations between merged orgs and venues, each listed once.
WITH RECURSIVE f AS (
  SELECT DISTINCT vt, local_id, trim(regexp_replace(lower(name), '[\s\pZ\x{0B}\x{85}]+', ' ', 'g')) AS form FROM (
    SELECT 3 AS vt, local_id, oname AS name FROM orgs UNION ALL SELECT 4, local_id, vname FROM venues) n
  WHERE local_id IS NOT NULL),
l AS (SELECT DISTINCT a.vt, a.local_id AS a, b.local_id AS b FROM f a JOIN f b ON a.vt = b.vt AND a.form = b.form AND a.form <> ''),
r AS (SELECT vt, a AS local_id, b AS seen FROM l UNION SELECT r.vt, r.local_id, l.b FROM r JOIN l ON l.vt = r.vt AND l.a = r.seen),
m AS (SELECT vt, local_id, MIN(seen) AS kept FROM r GROUP BY 1, 2),
e AS (
  SELECT 'coauthor' AS rel, row_id, LEAST(author_a, author_b) AS src, GREATEST(author_a, author_b) AS dst, joint_papers AS weight, 0 AS vt
  FROM coauthorships WHERE author_a <> author_b AND NOT isnan(joint_papers) AND NOT isinf(joint_papers)
  UNION ALL SELECT 'cites', row_id, citing_paper, cited_paper, 1.0, 0 FROM citations WHERE citing_paper <> cited_paper
  UNION ALL SELECT 'published', row_id, paper, venue, 1.0, 4 FROM publications WHERE paper IS NOT NULL AND venue IS NOT NULL
  UNION ALL SELECT 'works_at', row_id, author, org, 1.0, 3 FROM affiliations WHERE author IS NOT NULL AND org IS NOT NULL
  UNION ALL SELECT 'wrote', row_id, author, paper, position, 0 FROM authorships
  WHERE author IS NOT NULL AND paper IS NOT NULL AND position <> 0 AND NOT isnan(position) AND NOT isinf(position))
SELECT e.rel, e.src, COALESCE(m.kept, e.dst) AS dst, CASE WHEN e.rel = 'wrote' THEN MIN(e.weight) ELSE MAX(e.weight) END AS weight,
       COUNT(DISTINCT e.row_id) AS lines
FROM e LEFT JOIN m ON m.vt = e.vt AND m.local_id = e.dst GROUP BY e.rel, e.src, COALESCE(m.kept, e.dst)
