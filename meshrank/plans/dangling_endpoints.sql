-- Relation ends without a row in their vertex table.
WITH ends AS (
  SELECT 'coauthorships' AS rel, 'author_a' AS end_column, 1 AS vt, author_a AS local_id FROM coauthorships
  UNION ALL SELECT 'coauthorships', 'author_b', 1, author_b FROM coauthorships
  UNION ALL SELECT 'citations', 'citing_paper', 2, citing_paper FROM citations
  UNION ALL SELECT 'citations', 'cited_paper', 2, cited_paper FROM citations
  UNION ALL SELECT 'publications', 'paper', 2, paper FROM publications
  UNION ALL SELECT 'publications', 'venue', 4, venue FROM publications
  UNION ALL SELECT 'affiliations', 'author', 1, author FROM affiliations
  UNION ALL SELECT 'affiliations', 'org', 3, org FROM affiliations
  UNION ALL SELECT 'authorships', 'author', 1, author FROM authorships
  UNION ALL SELECT 'authorships', 'paper', 2, paper FROM authorships),
cnt AS (SELECT vt, local_id, COUNT(*) AS n FROM (
  SELECT 1 AS vt, local_id FROM authors UNION ALL SELECT 2, local_id FROM papers
  UNION ALL SELECT 3, local_id FROM orgs UNION ALL SELECT 4, local_id FROM venues) t GROUP BY vt, local_id)
SELECT rel, end_column, ends.local_id, COUNT(*) AS rows FROM ends
WHERE NOT EXISTS (SELECT 1 FROM cnt WHERE cnt.vt = ends.vt AND cnt.local_id = ends.local_id)
GROUP BY rel, end_column, ends.local_id
