-- The ten most frequent ids of each relation end column.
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
sizes AS (SELECT 'coauthorships' AS rel, COUNT(*) AS n FROM coauthorships UNION ALL SELECT 'citations', COUNT(*) FROM citations
  UNION ALL SELECT 'publications', COUNT(*) FROM publications UNION ALL SELECT 'affiliations', COUNT(*) FROM affiliations
  UNION ALL SELECT 'authorships', COUNT(*) FROM authorships),
c AS (SELECT rel, end_column, local_id, COUNT(*) AS rows FROM ends GROUP BY 1, 2, 3),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY rel, end_column ORDER BY rows DESC, local_id) AS place FROM c)
SELECT r.rel, r.end_column, CAST(r.place AS INTEGER) AS place, r.local_id, r.rows, r.rows / sizes.n AS share
FROM r JOIN sizes ON sizes.rel = r.rel WHERE r.place <= 10
