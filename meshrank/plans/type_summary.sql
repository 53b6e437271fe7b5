-- Network size per vertex type.
WITH v AS (
  SELECT DISTINCT vt, local_id FROM (
    SELECT 1 AS vt, local_id FROM authors UNION ALL SELECT 2, local_id FROM papers
    UNION ALL SELECT 3, local_id FROM orgs UNION ALL SELECT 4, local_id FROM venues
    UNION ALL SELECT 1, author_a FROM coauthorships UNION ALL SELECT 1, author_b FROM coauthorships
    UNION ALL SELECT 2, citing_paper FROM citations UNION ALL SELECT 2, cited_paper FROM citations
    UNION ALL SELECT 2, paper FROM publications UNION ALL SELECT 4, venue FROM publications
    UNION ALL SELECT 1, author FROM affiliations UNION ALL SELECT 3, org FROM affiliations
    UNION ALL SELECT 1, author FROM authorships UNION ALL SELECT 2, paper FROM authorships) t),
e AS MATERIALIZED (
  SELECT 1 AS src_vt, author_a AS src, 1 AS dst_vt, author_b AS dst, joint_papers AS w, false AS d FROM coauthorships
  UNION ALL SELECT 1, author_b, 1, author_a, joint_papers, false FROM coauthorships
  UNION ALL SELECT 2, citing_paper, 2, cited_paper, CAST(1 AS DOUBLE), false FROM citations
  UNION ALL SELECT 2, paper, 4, venue, CAST(1 AS DOUBLE), false FROM publications
  UNION ALL SELECT 4, venue, 2, paper, CAST(1 AS DOUBLE), false FROM publications
  UNION ALL SELECT 1, author, 3, org, CAST(1 AS DOUBLE), false FROM affiliations
  UNION ALL SELECT 3, org, 1, author, CAST(1 AS DOUBLE), false FROM affiliations
  UNION ALL SELECT 1, author, 2, paper, position, true FROM authorships
  UNION ALL SELECT 2, paper, 1, author, position, true FROM authorships),
deg AS (SELECT vt, local_id, SUM(i) AS in_edges, SUM(o) AS out_edges FROM (
  SELECT dst_vt AS vt, dst AS local_id, 1 AS i, 0 AS o FROM e UNION ALL SELECT src_vt, src, 0, 1 FROM e) t
  GROUP BY vt, local_id),
cnt AS (SELECT vt, local_id, COUNT(*) AS n FROM (
  SELECT 1 AS vt, local_id FROM authors UNION ALL SELECT 2, local_id FROM papers
  UNION ALL SELECT 3, local_id FROM orgs UNION ALL SELECT 4, local_id FROM venues) t GROUP BY vt, local_id)
SELECT CASE v.vt WHEN 1 THEN 'author' WHEN 2 THEN 'paper' WHEN 3 THEN 'org' WHEN 4 THEN 'venue' END AS vtype, COUNT(*) AS vertices, COUNT(cnt.n) AS listed, COUNT(*) - COUNT(cnt.n) AS unlisted,
       COALESCE(SUM(deg.in_edges), 0) AS in_edges, COUNT(*) FILTER (WHERE COALESCE(deg.in_edges, 0) = 0) AS isolated
FROM v LEFT JOIN deg ON deg.vt = v.vt AND deg.local_id = v.local_id
LEFT JOIN cnt ON cnt.vt = v.vt AND cnt.local_id = v.local_id GROUP BY v.vt
