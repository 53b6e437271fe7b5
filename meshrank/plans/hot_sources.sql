-- Vertices sending at least 1% of all directed edges, with their share.
WITH e AS MATERIALIZED (
  SELECT 1 AS src_vt, author_a AS src, 1 AS dst_vt, author_b AS dst, joint_papers AS w, false AS d FROM coauthorships
  UNION ALL SELECT 1, author_b, 1, author_a, joint_papers, false FROM coauthorships
  UNION ALL SELECT 2, citing_paper, 2, cited_paper, CAST(1 AS DOUBLE), false FROM citations
  UNION ALL SELECT 2, paper, 4, venue, CAST(1 AS DOUBLE), false FROM publications
  UNION ALL SELECT 4, venue, 2, paper, CAST(1 AS DOUBLE), false FROM publications
  UNION ALL SELECT 1, author, 3, org, CAST(1 AS DOUBLE), false FROM affiliations
  UNION ALL SELECT 3, org, 1, author, CAST(1 AS DOUBLE), false FROM affiliations
  UNION ALL SELECT 1, author, 2, paper, position, true FROM authorships
  UNION ALL SELECT 2, paper, 1, author, position, true FROM authorships),
deg AS (SELECT src_vt AS vt, src AS local_id, COUNT(*) AS out_edges FROM e GROUP BY 1, 2),
tot AS (SELECT SUM(out_edges) AS n FROM deg)
SELECT CASE vt WHEN 1 THEN 'author' WHEN 2 THEN 'paper' WHEN 3 THEN 'org' WHEN 4 THEN 'venue' END AS vtype, local_id, out_edges, out_edges / tot.n AS share
FROM deg, tot WHERE out_edges >= 0.01 * tot.n
