-- Lines written per exported file.
SELECT 'author' AS file, 'authors' AS source_table, COUNT(*) AS lines FROM authors
UNION ALL SELECT 'paper', 'papers', COUNT(*) FROM papers UNION ALL SELECT 'org', 'orgs', COUNT(*) FROM orgs
UNION ALL SELECT 'venue', 'venues', COUNT(*) FROM venues
UNION ALL SELECT 'coauth_vertex', 'coauthorships', COUNT(*) FROM coauthorships
UNION ALL SELECT 'citate_vertex', 'citations', COUNT(*) FROM citations
UNION ALL SELECT 'publish_vertex', 'publications', COUNT(*) FROM publications
UNION ALL SELECT 'work_vertex', 'affiliations', COUNT(*) FROM affiliations
UNION ALL SELECT 'wrote_vertex', 'authorships', COUNT(*) FROM authorships
